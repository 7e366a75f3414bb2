"""Repeat-buyer analytics on Spark.

From a marketplace activity log, shopper profiles and candidate
(shopper, seller) pairs, the package builds the 31 repeat-buyer features,
selects and scales them, cross-validates a random forest and an approximate
kernel SVM, and scores how likely each shopper is to buy again from a seller.
"""

__version__ = "0.1.0"
