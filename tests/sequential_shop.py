"""Row-by-row Python reference implementation of the shop's writes, used to validate the Spark jobs."""

import re
from collections import defaultdict
from datetime import datetime

from tests.support import sql_rows

INT_MAX = 2**31 - 1
NOW = datetime(2025, 1, 8)
GENERATED_ID_PREFIX = "generated"


def _fits_decimal_precision(amount):
    return amount is None or abs(amount) < 10**8


class SequentialShop:
    """Store each table as a dict from primary key to a list of the other column values.

    Generated order IDs start with `GENERATED_ID_PREFIX`.
    """

    def __init__(self, data_dir):
        self._data_dir, self.conditions = data_dir, {}
        self.catalog, self.reviews, self.accounts, self.orders = (
            {key: values for key, *values in self._read(table_name)}
            for table_name in (
                "product_catalog",
                "product_reviews",
                "customer_accounts",
                "shop_orders",
            )
        )
        self.items = {
            (order_id, product_id): values
            for order_id, product_id, *values in self._read("order_items")
        }

    def apply_batch(self):
        self.insert_products()
        self.insert_accounts()
        self.apply_change_requests()
        self.place_orders()
        self.insert_order_items()

    def insert_products(self):
        for _, name, description, category, price, stock in self._read("new_products"):
            if None in (name, description, price) or category not in (
                "coffee",
                "mug",
                "t-shirt",
            ):
                continue
            if len(name) <= 100 and 0 < price < 10**8 and 0 <= (stock or 0) <= INT_MAX:
                self.catalog[max(self.catalog) + 1] = [
                    name,
                    description,
                    category,
                    price,
                    stock or 0,
                ]

    def insert_accounts(self):
        emails = {account[1] for account in self.accounts.values()}
        for _, *values in self._read("new_accounts"):
            if None not in values and values[1] not in emails:
                emails.add(values[1])
                self.accounts[max(self.accounts) + 1] = [*values, NOW, False]

    def apply_change_requests(self):
        for (
            _,
            _,
            change_type,
            product_id,
            customer_id,
            delta,
            review,
            rating,
        ) in self._read("change_requests"):
            if (
                change_type == "add_review"
                and product_id in self.catalog
                and customer_id in self.accounts
            ):
                if review is not None and rating in range(1, 6):
                    self.reviews[max(self.reviews) + 1] = [
                        product_id,
                        customer_id,
                        review,
                        rating,
                    ]
            elif change_type == "soft_delete" and customer_id in self.accounts:
                self.accounts[customer_id][-1] = True
            elif (
                change_type == "adjust_stock"
                and product_id in self.catalog
                and delta is not None
            ):
                if 0 <= self.catalog[product_id][-1] + delta <= INT_MAX:
                    self.catalog[product_id][-1] += delta

    def place_orders(self):
        """Process order requests and return (request ID, status, items inserted, units deducted) for each."""
        lines_by_request = defaultdict(list)
        for _, request_id, *line in self._read("new_order_items"):
            lines_by_request[request_id].append(line)
        outcomes = []
        for request_id, _, client_order_id, customer_id, total in self._read(
            "new_orders"
        ):
            lines = lines_by_request[request_id]
            status = self._status(client_order_id, customer_id, total, lines)
            if status == "placed":
                order_id = (
                    f"{GENERATED_ID_PREFIX} {request_id}"
                    if client_order_id is None
                    else client_order_id.lower()
                )
                self.orders[order_id] = [customer_id, NOW, total]
                for product_id, quantity, price in lines:
                    self.items[order_id, product_id] = [quantity, price]
                    self.catalog[product_id][-1] -= quantity or 0
                outcomes.append(
                    (
                        request_id,
                        status,
                        len(lines),
                        sum(quantity or 0 for _, quantity, _ in lines),
                    )
                )
            else:
                outcomes.append((request_id, status, 0, 0))
        return outcomes

    def insert_order_items(self):
        order_ids = {
            request_id: client_order_id and client_order_id.lower()
            for request_id, _, client_order_id, *_ in self._read("new_orders")
        }
        for _, request_id, product_id, quantity, price in self._read("new_order_items"):
            if order_ids.get(request_id) in self.orders and self._valid_line(
                product_id, quantity, price
            ):
                self.items.setdefault(
                    (order_ids[request_id], product_id), [quantity, price]
                )

    def _read(self, table_name):
        """Return a table's distinct rows, filtered by its SQL predicate in `conditions`, if any."""
        return sql_rows(
            self._data_dir,
            f"SELECT DISTINCT * FROM {table_name} WHERE {self.conditions.get(table_name, True)} ORDER BY 1",
        )

    def _valid_line(self, product_id, quantity, price):
        return (
            product_id in self.catalog
            and (quantity is None or 1 <= quantity <= INT_MAX)
            and _fits_decimal_precision(price)
        )

    def _status(self, client_order_id, customer_id, total, lines):
        if (
            (
                client_order_id is not None
                and not re.fullmatch(
                    r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
                    client_order_id.lower(),
                )
            )
            or (customer_id is not None and customer_id not in self.accounts)
            or not _fits_decimal_precision(total)
            or not all(self._valid_line(*line) for line in lines)
            or len({product_id for product_id, _, _ in lines}) < len(lines)
        ):
            return "invalid"
        if client_order_id is not None and client_order_id.lower() in self.orders:
            return "duplicate"
        if any(
            (quantity or 0) > self.catalog[product_id][-1]
            for product_id, quantity, _ in lines
        ):
            return "no_stock"
        return "placed"
