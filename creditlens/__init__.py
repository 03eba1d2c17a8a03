"""creditlens: credit-default analytics on Spark.

Turns loan applications and monthly card history into per-applicant
features, fits preprocessing and tree ensembles with Spark ML, evaluates
scores with exact ROC / precision-recall tables, and scores and explains
applicants (TreeSHAP) in batch or on a stream.  Every step is a DataFrame
transformation, so the work is partitioned and shuffled by Spark.
"""

__version__ = "0.1.0"
