"""Purchase-order processing on Spark: turns OCR output from PDFs and photos into matched orders."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers that run on executors by value, so the package only needs
# to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
