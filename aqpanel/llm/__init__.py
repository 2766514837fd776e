"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator as a function from DataFrame to DataFrame. Python functions that
run on executors are shipped by value, so executors need numpy and pyarrow but no copy of this
package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
