"""Jobs over tables in many files move few rows and read positions once, with the same outcome."""

from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from pedalcast.operators import cleaning, places, repeats
from test_cleaning import frame, ride


def _delivered(spark, folder):
    """The same rides as one frame and as a table in many files."""
    ids = [f"r{i}" for i in range(60)] + ["r7", "r7", " r8", None, None]
    rows = [ride(r, "2025-10-01 08:00:00", f"2025-10-01 08:{10 + n % 40}:00") for n, r in enumerate(ids)]
    rides = frame(spark, rows)
    rides.repartition(2 * spark.sparkContext.defaultParallelism).write.parquet(folder)
    return rides, spark.read.parquet(folder)


def test_every_row_of_a_repeated_id_is_set_apart(spark, tmp_path):
    _, table = _delivered(spark, f"{tmp_path}/rides")
    single, repeated = repeats.split_repeated(table, "ride_id")
    assert single.groupBy("ride_id").count().where("count > 1").isEmpty()
    assert {r.ride_id for r in repeated.collect()} == {"r7", None}
    assertDataFrameEqual(single.unionByName(repeated), table)


def test_cleaning_many_files_compares_only_repeated_ids(spark, tmp_path):
    rides, table = _delivered(spark, f"{tmp_path}/rides")
    assert repeats.in_many_files(table) and not repeats.in_many_files(rides)
    unique = cleaning.deduplicated_rides(table, count_as="copies")
    assertDataFrameEqual(unique, cleaning.deduplicated_rides(rides, count_as="copies"))
    assert unique.agg(F.sum("copies")).first()[0] == 63 and unique.count() == 60


def test_station_directory_reads_positions_once(spark, tmp_path, capsys):
    rides, table = _delivered(spark, f"{tmp_path}/rides")
    directory = places.station_directory(table)
    directory.explain("formatted")
    reads = [line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema") and "start_lat" in line]
    assert len(reads) == 1
    found = {r.station_name: (r.station_id, r.latitude, r.sightings) for r in directory.collect()}
    assert found == {"A": ("s1", 40.7, 65), "B": ("s2", 40.8, 65)}
