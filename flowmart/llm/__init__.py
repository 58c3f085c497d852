"""Text corpus preparation for language-model training. Nothing else in the library depends on this package.

Every operator processes full texts of any length, treats null text as empty, and returns an empty
result for empty input. Output columns overwrite input columns of the same name; no other names collide.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
