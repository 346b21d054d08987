"""Fixed values of the detection job.

These values define the log format and the labelling convention; they must
stay as they are for results to match earlier runs of the job.
"""

# Op codes of the two session events, whatever channel word carries them.
LOGIN_OP = "5300030"
LOGOUT_OP = "5300035"

# Only log lines of this year are accepted by default.
LOG_YEAR = 2016

# Label values: a flagged actor-day is 0.0, a normal one 1.0.
FLAGGED_LABEL = 0.0
NORMAL_LABEL = 1.0

# Reproducible 70/30 split: the first 8 hex digits of md5('22|actor|day')
# below 0.7 * 2**32 put a row in train.
SPLIT_SEED = 22
TRAIN_FRACTION = 0.7
TRAIN_CUTOFF = 3006477107

# Width of the vectors saved by earlier runs.
SAVED_WIDTH = 200

# Metric names written in the reports.
SCORE_METRICS = ("areaUnderROC", "areaUnderPR")
PREDICTION_METRICS = ("accuracy", "precision", "recall", "f1Measure")

# Model names, in report order.
SCORING_MODELS = ("svm", "logistic")
PREDICTING_MODELS = ("tree", "forest", "bayes")
