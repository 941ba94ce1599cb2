"""The nine classifier families, in three hyperparameter profiles."""

from collections.abc import Mapping
from functools import partial

from parcelcast.models.base import Learner
from parcelcast.models.kernel_svm import KernelSvm
from parcelcast.models.linear import LinearSvm, LogisticRegression
from parcelcast.models.naive_bayes import GaussianNaiveBayes
from parcelcast.models.nearest import NearestNeighbours
from parcelcast.models.scaled import Scaled
from parcelcast.models.trees.boosting import Boosting
from parcelcast.models.trees.forest import DecisionTree, RandomForest

Catalogue = Mapping[str, Learner]

_depthwise = partial(Boosting, "depthwise")
_leafwise = partial(Boosting, "leafwise", min_leaf_rows=20, min_leaf_weight=0.001)
_symmetric = partial(Boosting, "symmetric")

BASE_LEARNERS: Catalogue = {
    "logistic_regression": LogisticRegression(c=0.5),
    "naive_bayes": GaussianNaiveBayes(),
    "knn": NearestNeighbours(k=9),
    "svm": KernelSvm(c=0.5),
    "decision_tree": DecisionTree(max_depth=8, min_split_rows=10, min_leaf_rows=5),
    "random_forest": RandomForest(
        trees=200, max_depth=10, min_split_rows=10, min_leaf_rows=5
    ),
    "boosting_depthwise": _depthwise(
        trees=500, max_depth=6, l2=0.5, row_share=0.8, feature_share=0.8
    ),
    "boosting_leafwise": _leafwise(
        trees=500, max_depth=6, l2=0.5, l1=0.2, feature_share=0.8, max_leaves=20
    ),
    "boosting_symmetric": _symmetric(trees=500, max_depth=6, l2=5.0),
}

# Stronger regularisation and smaller ensembles, to check whether the base profile overfits.
REGULARIZED_LEARNERS: Catalogue = {
    "logistic_regression": LogisticRegression(c=0.1, penalise_intercept=True),
    "naive_bayes": GaussianNaiveBayes(),
    "knn": NearestNeighbours(k=15),
    "svm": KernelSvm(c=0.5),
    "decision_tree": DecisionTree(max_depth=6, min_split_rows=10, min_leaf_rows=4),
    "random_forest": RandomForest(
        trees=200, max_depth=10, min_split_rows=5, min_leaf_rows=3
    ),
    "boosting_depthwise": _depthwise(
        trees=200, max_depth=4, l2=1.0, row_share=0.8, feature_share=0.8
    ),
    "boosting_leafwise": _leafwise(trees=200, max_depth=6, l2=0.5, max_leaves=20),
    "boosting_symmetric": _symmetric(trees=200, max_depth=6, l2=3.0),
}

# Simpler models for training sets balanced by synthetic oversampling.
REBALANCED_LEARNERS: Catalogue = {
    "logistic_regression": LogisticRegression(c=0.3, penalise_intercept=True),
    "naive_bayes": GaussianNaiveBayes(),
    "knn": NearestNeighbours(k=7, by_distance=True),
    "svm": LinearSvm(c=0.5),
    "decision_tree": DecisionTree(max_depth=5, min_split_rows=20, min_leaf_rows=10),
    "random_forest": RandomForest(
        trees=100, max_depth=8, min_split_rows=10, min_leaf_rows=5
    ),
    "boosting_depthwise": _depthwise(
        trees=200, max_depth=4, l2=2.0, l1=0.5, row_share=0.7, feature_share=0.7
    ),
    "boosting_leafwise": _leafwise(
        trees=200, max_depth=4, l2=2.0, l1=0.5, feature_share=0.7, max_leaves=15
    ),
    "boosting_symmetric": _symmetric(trees=200, max_depth=4, l2=6.0),
}

# The base profile with a calibrated SVM, for when probabilities are needed as well as predictions.
CALIBRATED_LEARNERS: Catalogue = {
    **BASE_LEARNERS,
    "svm": KernelSvm(c=0.5, calibration_folds=5),
}

# The base models that report feature importances. Coefficients are comparable only on standardised features.
EXPLAINABLE_LEARNERS: Catalogue = {
    "logistic_regression": Scaled(BASE_LEARNERS["logistic_regression"]),
    **{
        name: learner
        for name, learner in BASE_LEARNERS.items()
        if isinstance(learner, DecisionTree | RandomForest | Boosting)
    },
}
