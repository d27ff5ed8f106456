"""Compare validation results under the literal and intended rule profiles."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from fleetloom.quality.breadcrumbs import check_breadcrumbs
from fleetloom.settings import DEFAULTS, RuleProfile, Settings


def compare_rule_profiles(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the readings quarantined under only one profile, per batch and rule.

    ``first_seq`` identifies an example record.
    """

    def get_quarantined(profile: RuleProfile) -> DataFrame:
        quarantine = check_breadcrumbs(
            raw, replace(settings, profile=profile)
        ).quarantine()
        return quarantine.withColumn("dropped_under", lit(profile.value))

    quarantined = get_quarantined(RuleProfile.INTENDED).unionByName(
        get_quarantined(RuleProfile.LITERAL)
    )
    per_record = quarantined.groupBy("batch_id", "origin", "seq").agg(
        count("*").alias("profiles"),
        *(F.min(name).alias(name) for name in ("dropped_under", "rule")),
    )
    differences = per_record.filter("profiles = 1").groupBy(
        "batch_id", "dropped_under", "rule"
    )
    return differences.agg(count("*").alias("records"), F.min("seq").alias("first_seq"))
