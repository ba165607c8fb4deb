"""Spatial congestion reports: grid maps, jam overlap between nearby sensors, and spatiotemporal events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions.clock import FIVE_MINUTES, time_slot_index, slot_start
from jamline.functions.features import feature_values
from jamline.functions.geo import grid_cell
from jamline.functions.labels import jam_count_aggs, jam_total_aggs
from jamline.operators.examples import load_examples
from jamline.operators.medians import exact_medians
from jamline.operators.proximity import find_nearby_pairs
from jamline.operators.readings import with_position
from jamline.operators.regions import label_regions, pack_cell, unpack_cell
from jamline.operators.slots import count_slots, build_slot_bitmaps
from jamline.settings import DEFAULT_SETTINGS, ExportSettings
from jamline.sources.scratch import materialize

_REGION_CELLS_PER_DEGREE = 200


def compute_congestion_grid(
    examples: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Return the jam share and sensor count per grid cell and period of the day."""
    cell_columns = (
        grid_cell(F.col(axis), cells_per_degree).alias(f"{axis}_cell")
        for axis in ("lat", "lon")
    )
    return (
        with_position(examples)
        .groupBy(*cell_columns, *feature_values("period"), "sensor_id")
        .agg(*jam_count_aggs())
        .groupBy("lat_cell", "lon_cell", "period")
        .agg(*jam_total_aggs(), F.count("*").alias("n_sensors"))
    )


def compute_neighbour_overlaps(
    examples: DataFrame, max_distance_m: float = 500.0
) -> DataFrame:
    """Count the five-minute slots observed by both sensors of each nearby pair, and those where both or either jammed.

    A sensor's location is the median of its reported positions. The proximity join runs on sensors rather than
    readings, and slots are compared 64 at a time as bitmaps.
    """
    position_bitmaps = materialize(
        build_slot_bitmaps(with_position(examples), "sensor_id", "lat", "lon")
    )
    pairs = materialize(
        find_nearby_pairs(_median_positions(position_bitmaps), max_distance_m)
    )
    sensor_bitmaps = position_bitmaps.groupBy("sensor_id", "word").agg(
        F.bit_or("observed"), F.bit_or("jammed")
    )
    shared_slots = F.col("observed_a").bitwiseAND(F.col("observed_b"))
    return (
        pairs.join(
            sensor_bitmaps.toDF("sensor_a", "word", "observed_a", "jammed_a"),
            "sensor_a",
        )
        .join(
            sensor_bitmaps.toDF("sensor_b", "word", "observed_b", "jammed_b"),
            ["sensor_b", "word"],
        )
        .filter(shared_slots != 0)
        .groupBy("sensor_a", "sensor_b", "distance_m")
        .agg(
            count_slots(shared_slots).alias("n_shared"),
            count_slots(F.col("jammed_a").bitwiseAND(F.col("jammed_b"))).alias(
                "n_both"
            ),
            count_slots(
                F.col("jammed_a").bitwiseOR(F.col("jammed_b")).bitwiseAND(shared_slots)
            ).alias("n_either"),
        )
    )


def find_regions(examples: DataFrame) -> DataFrame:
    """Return congestion events as connected components of jammed cells, each five minutes by 1/200 of a degree.

    Each region is identified by its minimum cell and includes its ``last_slot``, cell count and sensor count.
    """
    grid_coords = (
        grid_cell(F.col(axis), _REGION_CELLS_PER_DEGREE) for axis in ("lat", "lon")
    )
    cell_id = pack_cell(
        time_slot_index(F.col("measured_at"), FIVE_MINUTES), *grid_coords
    )
    jams = with_position(examples.filter("jam"))
    jammed_cells = materialize(
        jams.groupBy(cell_id.alias("cell")).agg(
            F.collect_set("sensor_id").alias("sensors")
        )
    )
    regions = (
        jammed_cells.join(label_regions(jammed_cells), "cell")
        .select(
            "region", "cell", F.posexplode("sensors").alias("sensor_no", "sensor_id")
        )
        .groupBy("region")
        .agg(
            F.max("cell").alias("last_cell"),
            F.count_if(F.col("sensor_no") == 0).alias("n_cells"),
            F.count_distinct("sensor_id").alias("n_sensors"),
        )
    )
    first_slot, lat_cell, lon_cell = unpack_cell(F.col("region"))
    last_slot, _, _ = unpack_cell(F.col("last_cell"))
    return regions.select(
        slot_start(first_slot, FIVE_MINUTES).alias("first_slot"),
        lat_cell.alias("lat_cell"),
        lon_cell.alias("lon_cell"),
        slot_start(last_slot, FIVE_MINUTES).alias("last_slot"),
        "n_cells",
        "n_sensors",
    )


def _median_positions(position_bitmaps: DataFrame) -> DataFrame:
    histogram = (
        position_bitmaps.unpivot(
            ["sensor_id", "n_examples"], ["lat", "lon"], "axis", "value"
        )
        .groupBy("sensor_id", "axis", "value")
        .agg(F.sum("n_examples").alias("weight"))
    )
    medians = exact_medians(histogram, ["sensor_id", "axis"])
    return medians.groupBy("sensor_id").pivot("axis", ["lat", "lon"]).max("median")


def jam_grid_map(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate congestion on a 0.01-degree grid, by period of the day."""
    return compute_congestion_grid(load_examples(spark, data_dir, settings))


def neighbour_jam_overlap(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find sensors within 500 m of each other and count how often they are jammed at the same time."""
    return compute_neighbour_overlaps(load_examples(spark, data_dir, settings))


def jam_regions(
    spark: SparkSession, data_dir: str, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster jams that are adjacent in space and time into congestion events."""
    return find_regions(load_examples(spark, data_dir, settings))
