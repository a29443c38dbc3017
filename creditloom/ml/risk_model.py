"""A fitted classifier bundled with the feature metadata needed for scoring."""

from dataclasses import asdict, dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from creditloom.ml.fitting import supports_missing_values
from creditloom.ml.stages import FeatureAssembler, ProbabilityColumns
from creditloom.operators.features import FEATURE_NAMES, STANDARD_FEATURES, FeatureSet
from creditloom.schemas import APPLICATION_COLUMNS
from creditloom.sources.filesystem import write_json, write_lines
from creditloom.sources.versions import resolve_current_version, new_version

PIPELINE_DIR = "pipeline"
FEATURE_LIST_FILE = "features.txt"
COLUMN_LIST_FILE = "columns.txt"
CATEGORIES_FILE = "categories.json"
FEATURE_OPTIONS_FILE = "feature_options.json"


@dataclass(frozen=True)
class RiskModel:
    """A classifier, its ordered input features, and the feature set they come from."""

    classifier: Model
    features: tuple[str, ...] = FEATURE_NAMES
    feature_set: FeatureSet = STANDARD_FEATURES

    @property
    def pipeline(self) -> PipelineModel:
        """The full model as a Spark ML pipeline that scores a feature table."""
        assembler = FeatureAssembler.of(
            self.features, self.feature_set, supports_missing_values(self.classifier)
        )
        return PipelineModel([assembler, self.classifier, ProbabilityColumns()])

    @property
    def bureau_features(self) -> list[str]:
        """The distinct input features derived from the applicant's credit history rather than the application."""
        contract_type_features = self.feature_set.vocabulary.features(
            "name_contract_type"
        )
        return [
            name
            for name in dict.fromkeys(self.features)
            if name not in contract_type_features
        ]

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``probability_0`` and ``probability_1`` to a batch or streaming feature table.

        Inputs are matched by name, and a missing column raises an error. Nulls are treated as 0, except by
        second-order trees, which learn a default direction for them.
        """
        return self.pipeline.transform(features_df)

    def save(self, spark: SparkSession, path: str) -> str:
        """Publish the model as a new version under ``path`` and return the version directory."""
        with new_version(spark, path) as version_dir:
            self.write_into(spark, version_dir)
        return version_dir

    def write_into(self, spark: SparkSession, version_dir: str) -> None:
        """Write the ``pipeline`` and human-readable metadata to a version directory that the caller publishes."""
        options = asdict(self.feature_set)
        self.pipeline.save(f"{version_dir}/{PIPELINE_DIR}")
        write_lines(spark, f"{version_dir}/{FEATURE_LIST_FILE}", self.features)
        write_lines(
            spark,
            f"{version_dir}/{COLUMN_LIST_FILE}",
            (*APPLICATION_COLUMNS, *self.feature_set.names()),
        )
        write_json(spark, f"{version_dir}/{CATEGORIES_FILE}", options.pop("vocabulary"))
        write_json(spark, f"{version_dir}/{FEATURE_OPTIONS_FILE}", options)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        """Load the latest complete model version under ``path``, or the specific version that ``path`` points to."""
        assembler, classifier, _ = PipelineModel.load(
            f"{resolve_current_version(spark, path)}/{PIPELINE_DIR}"
        ).stages
        return cls(classifier, tuple(assembler.getInputCols()), assembler.feature_set)
