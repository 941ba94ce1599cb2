"""The preprocessed shipment history, used as input by most jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from parcelcast.functions.outcomes import has_valid_label
from parcelcast.functions.validation import invalid_form_fields
from parcelcast.operators.preparation import Preparation
from parcelcast.runtime import materialize
from parcelcast.schema import ATTRIBUTES, CODES, FEATURES
from parcelcast.sources.tables import distinct_requests, distinct_shipments


@dataclass(frozen=True)
class History:
    """The ``features`` of labelled shipments, with ``id`` and ``label``, and their fitted ``preparation``."""

    preparation: Preparation
    features: DataFrame

    @classmethod
    def prepare(
        cls, shipments_df: DataFrame, passthrough_cols: Sequence[str] = ()
    ) -> Self:
        """Fit preprocessing on the labelled shipments and transform them. Shipment ids must be unique."""
        labelled_df = materialize(shipments_df.filter(has_valid_label()))
        preparation = Preparation.fit(labelled_df)
        return cls(
            preparation,
            preparation.transform(labelled_df).select(
                "id", *passthrough_cols, *FEATURES, "label"
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Self:
        """Load, deduplicate and preprocess the ``shipments`` table."""
        return cls.prepare(distinct_shipments(spark, data_dir))

    def request_features(self, data_dir: str) -> DataFrame:
        """Return features for the requests that pass form validation and that the fitted encoders can encode."""
        requests_df = distinct_requests(
            self.features.sparkSession, data_dir, *ATTRIBUTES
        )
        prepared_df = self.preparation.transform(
            requests_df.filter(invalid_form_fields() == "")
        )
        return prepared_df.dropna(subset=CODES).select("request_id", *FEATURES)
