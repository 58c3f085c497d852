"""Generate small random tables with many nulls, ties, duplicates, orphan rows, hot keys and boundary values.

All addresses, names, emails, hashes and corrupt lines are synthetic test data.
"""

import random
import uuid
from datetime import datetime, timedelta
from decimal import Decimal

from flowmart.sources.tables import FLOW_COLUMNS
from tests.support import make_capture_line, make_flow

INT_MAX = 2**31 - 1
FIRST_DAY_EPOCH_SECONDS = 1_710_028_800

# The third category intentionally has no products.
_CATEGORIES = ["coffee", "mug"]


def generate_edge_case_tables(seed):
    """Generate row tuples for every input table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "network_traffic": _generate_flows(rng),
        "flow_lines": _generate_capture_lines(rng),
        **_generate_shop_tables(rng),
    }
    return tables | _generate_incoming_tables(
        rng, [order[0] for order in tables["shop_orders"]]
    )


def _maybe_edge_case(rng, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _skewed_choice(rng, values):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _with_duplicates(rng, records):
    records = records + rng.sample(records, len(records) // 10) + records[:1] * 20
    rng.shuffle(records)
    return records


def _generate_flows(rng):
    hosts = [f"10.0.{i % 3}.{i}" for i in range(18)]
    hosts += [
        "",
        " 10.0.0.1",
        "10.0.0.01",
        "10.0.0.256",
        "10.0.0.1\n",
        "2001:db8::1",
        "é",
        "\U0001f600",
        "～",
        None,
    ]
    ports = ["80", "0x0050", "-", None, *map(str, range(20, 36))]

    def generate_flow(**overrides):
        # Use a coarse time grid so that many timestamps tie or differ by exactly one window length.
        start_time = (
            FIRST_DAY_EPOCH_SECONDS
            + 86400 * _skewed_choice(rng, range(9))
            + 300 * _skewed_choice(rng, range(40))
            + rng.choice([0, 0, 0.5, 30])
        )
        numeric_columns = (
            name for name, dtype in FLOW_COLUMNS.items() if dtype != "string"
        )
        values = {
            name: _maybe_edge_case(rng, rng.randrange(50), None)
            for name in numeric_columns
        }
        values |= {
            "srcip": _skewed_choice(rng, hosts),
            "dstip": _skewed_choice(rng, hosts[1:] + hosts[:1]),
            "sport": rng.choice(ports),
            "dsport": _skewed_choice(rng, ports),
            "proto": rng.choice(["tcp", "tcp", "TCP", "udp ", None]),
            "state": rng.choice(["FIN", "CON", None]),
            "service": rng.choice(["-", " -", "", "dns", "ssh", "télé", None]),
            "dur": _maybe_edge_case(rng, rng.randrange(5000) / 64, None),
            "sbytes": _maybe_edge_case(rng, rng.randrange(200), None, 0, 100, INT_MAX),
            "stcpb": 2**60 + rng.randrange(5) * 2**50,
            "swin": 255,
            "dwin": None,
            "stime": _maybe_edge_case(rng, start_time, None),
            "ltime": _maybe_edge_case(
                rng, start_time + rng.choice([0, 300, 900]), None, start_time - 1
            ),
            "attack_cat": rng.choice(
                [
                    None,
                    None,
                    "Normal",
                    "normal",
                    "",
                    "Probe",
                    " Probe ",
                    "Flood",
                    "Détour",
                ]
            ),
            "label": _maybe_edge_case(rng, rng.randrange(2), None, 2, -1),
        }
        return make_flow(**values | overrides)

    records = [generate_flow() for _ in range(1500)]
    for port, jitter in enumerate([0, 2, 4, 5, 6, 7, 8, 30]):
        times = [
            FIRST_DAY_EPOCH_SECONDS + 60 * step + rng.randint(-jitter, jitter)
            for step in range(rng.choice([7, 8, 90]))
        ]
        records += [
            generate_flow(
                srcip="10.1.1.1", dstip="10.2.2.2", dsport=str(port), stime=time
            )
            for time in times
        ]
    return _with_duplicates(rng, records)


def _generate_capture_lines(rng):
    def generate_line(allow_corrupt):
        def random_numeric_field(*invalid_values):
            return _maybe_edge_case(
                rng,
                rng.choice([1, " 0 ", "+7", '"12"', "NA", ""]),
                *(invalid_values if allow_corrupt else ["null"]),
            )

        line = make_capture_line(
            srcip=rng.choice(["10.0.0.1", "10.0.0.2", "#N/A", "#host"]),
            proto="tcp",
            service=rng.choice(
                ['"a,""b"""', '""', " x ", "télé", "back\\slash", '"NULL"']
            ),
            dur=random_numeric_field("2f", "1e50", " ", "inf"),
            sbytes=random_numeric_field("12.0", "0x01f4", "2147483648", '"1,204"'),
            stime=random_numeric_field("1e999", "."),
            attack_cat=rng.choice(["", "Probe", '" Probe"']),
            label=random_numeric_field("1e3", "yes"),
        )
        return _maybe_edge_case(
            rng,
            line,
            b"",
            b"   ",
            b"10.0.0.3,80",
            *([line + b",", line + b",1,2"] if allow_corrupt else []),
        )

    file_names = ["clean one.csv", "a+b%20[1].csv", "spoilt.csv", "été.csv"]
    file_per_line = [name for name in file_names for _ in range(120)]
    lines = [
        (i, name, generate_line(name in file_names[2:]))
        for i, name in enumerate(file_per_line)
    ]
    return [*lines, (999, "blank.csv", b"")]


def _random_amount(rng):
    return Decimal(rng.randrange(1, 12) * 25) / 100


def _random_order_id(rng):
    return str(uuid.UUID(int=rng.getrandbits(128)))


def _generate_shop_tables(rng):
    def random_timestamp():
        return datetime(2024, rng.choice([1, 2, 4, 7, 9, 10, 12]), 1) - timedelta(
            microseconds=rng.randrange(2)
        )

    catalog = [
        (
            i,
            f"product {i % 20}",
            "",
            _maybe_edge_case(rng, rng.choice(_CATEGORIES), "Mug"),
            _random_amount(rng),
            stock,
        )
        for i, stock in zip(
            range(1, 31), [90, INT_MAX, *(rng.randrange(12) for _ in range(28))]
        )
    ]
    email_templates = "é{}@shop.test", "É{}@shop.test ", "x{}@shop.test"
    emails = [template.format(i) for i in range(10) for template in email_templates]
    accounts = [
        (
            i,
            f"name {i % 7}",
            email,
            "#",
            _maybe_edge_case(rng, random_timestamp(), None),
            _maybe_edge_case(rng, False, True, None),
        )
        for i, email in enumerate(emails, 1)
    ]
    orders = [
        (
            _random_order_id(rng),
            _maybe_edge_case(rng, _skewed_choice(rng, range(1, 22)), None, 99),
            _maybe_edge_case(rng, random_timestamp(), None),
            _maybe_edge_case(rng, _random_amount(rng), None, Decimal(-3), Decimal(0)),
        )
        for _ in range(120)
    ]
    order_ids = [order[0] for order in orders[:100]] + [_random_order_id(rng)]
    item_keys = {
        (
            _skewed_choice(rng, order_ids),
            _maybe_edge_case(rng, _skewed_choice(rng, range(1, 23)), 99),
        )
        for _ in range(600)
    }
    items = [
        (
            *key,
            _maybe_edge_case(rng, rng.randint(1, 3), None, INT_MAX),
            _maybe_edge_case(rng, _random_amount(rng), None, Decimal(0)),
        )
        for key in sorted(item_keys)
    ]
    reviews = [
        (3 * i, rng.randint(1, 28), rng.randint(1, 31), "text", rng.randint(2, 5))
        for i in range(150)
    ]
    return {
        "product_catalog": catalog,
        "customer_accounts": accounts,
        "shop_orders": orders,
        "order_items": items,
        "product_reviews": reviews,
    }


def _generate_incoming_tables(rng, existing_order_ids):
    def random_sent_at():
        return _maybe_edge_case(
            rng, datetime(2025, 1, 1) + timedelta(minutes=20 * rng.randrange(12)), None
        )

    def random_request_amount():
        return _maybe_edge_case(
            rng,
            _random_amount(rng),
            None,
            Decimal(0),
            Decimal("99999999.99"),
            Decimal(10**8),
            Decimal(-(10**8)),
        )

    def random_foreign_key():
        return _maybe_edge_case(rng, _skewed_choice(rng, range(1, 33)), None, 999)

    conflicting_ids = [_random_order_id(rng) for _ in range(25)]

    def random_request_order_id():
        order_id = rng.choice(
            [
                None,
                _random_order_id(rng),
                rng.choice(conflicting_ids),
                rng.choice(conflicting_ids).upper(),
            ]
        )
        return _maybe_edge_case(
            rng,
            order_id,
            "",
            conflicting_ids[0] + "\n",
            *map(str.upper, existing_order_ids[:6]),
        )

    def random_email():
        return _maybe_edge_case(
            rng, f"x{_skewed_choice(rng, range(30, 0, -1))}@shop.test", None
        )

    def random_quantity():
        return _maybe_edge_case(rng, rng.randint(1, 4), None, None, 0, INT_MAX, 2**62)

    products = [
        (
            i,
            _maybe_edge_case(
                rng, f"product {i}", None, "", "\U0001f600" * 100, "x" * 101
            ),
            _maybe_edge_case(rng, "", None),
            _maybe_edge_case(rng, "t-shirt", None, "mug "),
            random_request_amount(),
            _maybe_edge_case(rng, rng.choice([None, 5]), -1, INT_MAX, INT_MAX + 1),
        )
        for i in range(150)
    ]
    accounts = [
        (i, _maybe_edge_case(rng, "name", None), random_email(), "#")
        for i in range(100)
    ]
    orders = [
        (
            i,
            random_sent_at(),
            random_request_order_id(),
            random_foreign_key(),
            random_request_amount(),
        )
        for i in range(300)
    ]
    lines = [
        (
            i,
            rng.randrange(310),
            random_foreign_key(),
            random_quantity(),
            random_request_amount(),
        )
        for i in range(420)
    ]
    request_kinds = ["adjust_stock"] * 20 + ["add_review"] * 8
    request_kinds += [
        "soft_delete",
        "delete_product",
        "delete_account",
        "ADD_REVIEW",
        None,
    ]
    changes = [
        (
            i,
            random_sent_at(),
            rng.choice(request_kinds),
            random_foreign_key(),
            random_foreign_key(),
            _maybe_edge_case(rng, rng.randint(-9, 7), None, -INT_MAX),
            _maybe_edge_case(rng, "", None),
            _maybe_edge_case(rng, rng.randint(1, 5), None, 0, 6, 2**15),
        )
        for i in range(900)
    ]
    tables = {
        "new_products": products,
        "new_accounts": accounts,
        "new_orders": orders,
        "new_order_items": lines,
        "change_requests": changes,
    }
    return {name: _with_duplicates(rng, records) for name, records in tables.items()}
