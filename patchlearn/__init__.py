"""patchlearn: land-cover classification of image-texture patches on Apache Spark.

The library turns per-class training files of grey-level co-occurrence (GLCM)
texture features into labelled feature tables, fits and compares MLlib
classifiers with reproducible splits and cross-validation, and applies the
chosen model to whole radar scenes to report each land-cover class's share.

Every job is a DataFrame/MLlib plan: the caller owns the SparkSession, and only
models, label dictionaries and small per-class summaries reach the driver.
"""

from patchlearn.config import CLASS_NAMES, FEATURES

__all__ = ["CLASS_NAMES", "FEATURES"]
