"""Schemas, column roles and input tables for the health questionnaire."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from counterweight.layout import Layout
from counterweight.operators.cleaning import (
    RecodeRules,
    drop_incomplete,
    recode,
    rules_from_table,
)
from counterweight.operators.scoring import (
    Models,
    SavedModel,
    load_model,
    models_from_table,
)
from counterweight.sources.csv_lines import restore_files
from counterweight.sources.tables import read_table
from counterweight.workspace import scratch_folder

KEY = "response_id"
TARGET = "had_heart_attack"
STATE = "state_name"

# Categorical feature columns, in feature vector order.
CATEGORICAL = (
    "sex",
    "general_health",
    "physical_activities",
    "had_angina",
    "had_stroke",
    "had_asthma",
    "had_skin_cancer",
    "had_copd",
    "had_depressive_disorder",
    "had_kidney_disease",
    "had_arthritis",
    "had_diabetes",
    "deaf_or_hard_of_hearing",
    "blind_or_vision_difficulty",
    "difficulty_concentrating",
    "difficulty_walking",
    "difficulty_dressing_bathing",
    "difficulty_errands",
    "smoker_status",
    "e_cigarette_usage",
    "race_ethnicity_category",
    "age_category",
    "alcohol_drinkers",
    "covid_pos",
    "last_checkup_time",
    "chest_scan",
    "hiv_testing",
    "high_risk_last_year",
)

# Numeric feature columns, in outlier removal order.
NUMERIC = (
    "physical_health_days",
    "mental_health_days",
    "sleep_hours",
    "height_in_meters",
    "bmi",
)

# Survey columns that are not used as features.
UNUSED = (
    STATE,
    "weight_in_kilograms",
    "removed_teeth",
    "flu_vax_last12",
    "pneumo_vax_ever",
    "tetanus_last10_tdap",
)

ANSWERS = (TARGET, *CATEGORICAL, *NUMERIC, *UNUSED)
LAYOUT = Layout(KEY, TARGET, CATEGORICAL, NUMERIC)

_NUMBER_TYPES = {
    KEY: LongType(),
    "physical_health_days": DoubleType(),
    "mental_health_days": DoubleType(),
    "sleep_hours": IntegerType(),
    "height_in_meters": DoubleType(),
    "bmi": DoubleType(),
    "weight_in_kilograms": DoubleType(),
}
SCHEMA = StructType(
    [
        StructField(name, _NUMBER_TYPES.get(name, StringType()))
        for name in (KEY, *ANSWERS)
    ]
)

# Explicit schemas for the other tables. These avoid schema inference in each job and keep the
# feed's timestamps timezone-naive regardless of session settings.
_ANSWER_COLUMNS = ", ".join(
    f"{name} {SCHEMA[name].dataType.simpleString()}" for name in ANSWERS
)
_DECLARED_COLUMNS = {
    "survey_feed": (
        "message_id bigint, response_id bigint, answered_at timestamp_ntz, "
        f"received_at timestamp_ntz, {_ANSWER_COLUMNS}"
    ),
    "survey_csv_lines": "line_id bigint, file_id bigint, line_no bigint, line_text string",
    "scored_cases": (
        "case_id bigint, model_name string, data_split string, state_name string, sex string, "
        "age_category string, label double, prediction double, probability array<double>"
    ),
    "recode_rules": "rule_id bigint, column_name string, old_value string, new_value string",
    "survey_codebook": (
        "column_name string, answers array<string>, min_value double, max_value double"
    ),
    "saved_model_terms": (
        "term_id bigint, model_name string, term string, coefficient double, "
        "answers array<string>, scale_min double, scale_max double"
    ),
}

# Name of the production model; the other saved models are challengers.
CHAMPION = "champion"


@dataclass(frozen=True)
class Tables:
    """Lazily loaded study tables from a single data directory."""

    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        """Read a table by name, using its declared schema if it has one."""
        return read_table(self.spark, self.data_dir, name, _DECLARED_COLUMNS.get(name))

    @cached_property
    def responses(self) -> DataFrame:
        """The main survey wave: one typed, uncleaned row per submission."""
        return self.read("survey_responses")

    @cached_property
    def feed(self) -> DataFrame:
        """The later survey wave: one row per delivery of a new or corrected submission."""
        return self.read("survey_feed")

    @cached_property
    def csv_lines(self) -> DataFrame:
        """Raw CSV exports, one row per line."""
        return self.read("survey_csv_lines")

    @cached_property
    def csv_folder(self) -> str:
        """URI of a shared scratch directory containing the raw exports as CSV files."""
        path = (scratch_folder(self.spark) / "exports").uri
        restore_files(self.csv_lines, path)
        return path

    @cached_property
    def score_log(self) -> DataFrame:
        """Predictions logged by the models of an earlier study."""
        return self.read("scored_cases")

    @cached_property
    def rules(self) -> RecodeRules:
        """Recoding rules that map long answers to short values."""
        return rules_from_table(self.read("recode_rules"))

    @cached_property
    def saved_models(self) -> Models:
        """All saved models. They expect recoded input."""
        return models_from_table(self.read("saved_model_terms"), LAYOUT)

    @cached_property
    def champion(self) -> SavedModel:
        """The saved model currently in production."""
        return load_model(self.read("saved_model_terms"), LAYOUT, CHAMPION)

    @cached_property
    def labelled(self) -> DataFrame:
        """Complete, recoded responses with a valid label, including duplicates and outliers."""
        return recode(
            drop_incomplete(self.responses).filter(LAYOUT.has_class()), self.rules
        )
