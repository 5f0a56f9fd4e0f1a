"""Plans that analyse the encounter log: episodes, statistics, graphs and ML models."""

from pyspark.sql import DataFrame, SparkSession

from skygap.analysis import episodes, networks, pairs, statistics
from skygap.learning import episode_kinds, verdicts
from skygap.sources.tables import InputTables
from skygap.storage.warehouse import Warehouse


def undirected_pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each unordered pair, regardless of which aircraft was further south."""
    return pairs.summarize_unordered_pairs(InputTables(spark, data_dir).encounter_log())


def nearest_airport_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the airport nearest to each pair's closest approach."""
    inputs = InputTables(spark, data_dir)
    return pairs.find_nearest_airport_per_pair(
        inputs.encounter_log(), inputs.airports()
    )


def encounter_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each pair's per-second encounters into episodes."""
    return episodes.find_episodes(InputTables(spark, data_dir).encounter_log())


def episode_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each episode as head-on, crossing or same-direction, and compute its relative speed."""
    return episodes.get_episode_motion(InputTables(spark, data_dir).encounter_log())


def encounter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate encounter counts by day, altitude class and type, including all subtotals."""
    return statistics.rollup_encounter_counts(
        InputTables(spark, data_dir).encounter_log()
    )


def aircraft_encounter_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all aircraft by the number of distinct aircraft they encountered."""
    return statistics.rank_aircraft(InputTables(spark, data_dir).encounter_log())


def approx_separation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate separation percentiles per day and altitude class."""
    return statistics.compute_separation_quantiles(
        InputTables(spark, data_dir).encounter_log()
    )


def sample_pairs_for_review(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw an unbiased, reproducible sample of pairs for analyst review, stratified by day and altitude class."""
    return statistics.sample_pairs(
        InputTables(spark, data_dir).encounter_log(), seed=seed
    )


def aircraft_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group aircraft into connected components of the encounter graph."""
    return networks.find_aircraft_components(
        InputTables(spark, data_dir).encounter_log()
    )


def multi_aircraft_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the seconds in which three or more aircraft were near one another."""
    return networks.find_multi_aircraft_encounters(
        InputTables(spark, data_dir).encounter_log()
    )


def encounter_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent grid cells with high pair counts into hotspots."""
    return networks.find_hotspots(InputTables(spark, data_dir).encounter_log())


def classify_pair_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on analyst verdicts and predict a label for every pair and day."""
    inputs = InputTables(spark, data_dir)
    return verdicts.classify_pair_days(
        inputs.encounter_log(), inputs.pair_reviews(), Warehouse.scratch(spark)
    )


def cluster_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group episodes into four clusters by duration and separation."""
    return episode_kinds.cluster(encounter_episodes(spark, data_dir))
