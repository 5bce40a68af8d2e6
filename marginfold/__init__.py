"""Large-scale binary classification on Spark: clean, encode, train a kernel SVM, tune and score."""

__version__ = "0.1.0"
