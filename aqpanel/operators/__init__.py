"""Panel operators: ordering, features, splits, imputation, quantiles and scaling.

Every window here is partitioned by the series key, so a whole chain of them plans as one hash
exchange on that key followed by sorts inside each partition.
"""
