"""Names and defaults shared by every job."""

# The eight GLCM texture measures, in the order the training files and the
# scene tables carry them.
FEATURES = [
    "contrast",
    "dissimilarity",
    "homogeneity",
    "asm",
    "energy",
    "entropy",
    "glcm_mean",
    "glcm_variance",
]

# The land-cover classes, in ascending code-point order (their label index).
CLASS_NAMES = ["alongside", "building", "road", "vegetation", "water"]

# Seed used by every split, fold assignment and randomised learner.
SEED = 42

# Share of rows that train in the 80/20 splits.
TRAIN_PERCENT = 80

# Number of cross-validation folds.
NUM_FOLDS = 10

# Upper bound on the number of distinct classes a label dictionary may hold.
# The dictionary is collected to the driver and broadcast inside expressions,
# so its size must stay bounded whatever the data volume.
MAX_CLASSES = 10_000

# Default model settings: multinomial Naive Bayes smoothing, tree depth,
# forest size, and elastic-net logistic regression parameters.
NB_SMOOTHING = 0.01
TREE_MAX_DEPTH = 10
FOREST_NUM_TREES = 10
LOGISTIC_REG_PARAM = 0.01
LOGISTIC_ELASTIC_NET = 0.8
LOGISTIC_HOLDOUT_ITER = 10
LOGISTIC_CV_ITER = 300

# Display names used in printed model reports.
DISPLAY_NAMES = {
    "naive_bayes": "Naive Bayes",
    "random_forest": "Random Forest",
    "decision_tree": "Decision Tree",
    "logistic_regression": "Logistic Regression",
}

MODEL_ORDER = ["naive_bayes", "random_forest", "decision_tree", "logistic_regression"]
