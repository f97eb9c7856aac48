"""Preparing text corpora for language-model training: deduplication, filters, counts, mixing, archives.

Functions that run in Python workers are sent along with each job, so the
package need not be installed on the executors.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
