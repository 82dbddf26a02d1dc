"""Tests for sources and sinks: CSV, serial lines, folders, file trees and versioned tables."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from leafline import workspace
from leafline.operators.small_tables import create_local_table
from leafline.session import overridden
from leafline.sources.crop_samples import import_samples_csv, read_samples_csv
from leafline.sources.csv_files import read_csv, write_csv
from leafline.sources.file_trees import read_files, write_files
from leafline.sources.folders import Folder, build_once
from leafline.sources.serial_lines import parse_lines
from leafline.sources.tables import write_table
from leafline.sources.versioned import KeyedTable, VersionedTable
from tests.support import make_arrow_table, at, collect_by_key


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    texts = [
        " x ",
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "a\r\nb",
        "a\nb",
        "\r",
        "#",
        "null",
        "\0",
        "lœss",
    ]
    rows = [(text, i, 0.1 * 3**-i) for i, text in enumerate(texts)]
    schema = "text string, id int, number double"
    write_csv(create_local_table(spark, schema, rows), f"{tmp_path}/csv")
    assert sorted(
        map(tuple, read_csv(spark, f"{tmp_path}/csv", schema).collect())
    ) == sorted(rows)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "last, is_split", [('say "a,b"', True), ('a"\n"b', False), ("\r", False)]
)
def test_large_csv_is_split_unless_it_has_multiline_values(
    spark, tmp_path, ending, last, is_split
):
    rows = list(enumerate([" x ", "a,b", '"', "\\", "#", "lœss"] * 500 + [last]))
    quoted_lines = (
        '{},"{}"'.format(row_id, text.replace('"', '""')) for row_id, text in rows
    )
    (tmp_path / "one.csv").write_bytes(
        ending.join(["id,text", *quoted_lines, ""]).encode()
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        loaded_df = read_csv(spark, f"{tmp_path}/one.csv", "id int, text string")
        assert (loaded_df.rdd.getNumPartitions() > 1) == is_split
        assert sorted(map(tuple, loaded_df.collect())) == rows


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    header = "sample_id,label,soil_type,water_source_type,growth_stage,humidity,temperature,ph"
    (tmp_path / "swapped.csv").write_text(
        f"{header},n,p,k,rainfall,sunlight\n1,rice{',' * 11}\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_samples_csv(spark, f"{tmp_path}/swapped.csv").collect()


def test_csv_import_rejects_missing_required_columns(spark, tmp_path):
    (tmp_path / "few.csv").write_text("label,soil_type,N\nrice,loam,7\n")
    with pytest.raises(ValueError, match="growth_stage"):
        import_samples_csv(spark, f"{tmp_path}/few.csv")


def test_lines_are_parsed_as_strict_json(spark):
    # Synthetic payloads; the later ones attempt injection into the parser's JSON wrapper.
    cases = {
        '{"ph":6,"ph":7}': ("ok", 7),
        '{"ph":7,"ph":"7"}': ("ok", None),
        '{"K":{"x":1,"x":2},"ph":7}': ("ok", 7),
        '{"\\u0070h":0.5e1}': ("ok", 5),
        '\r\n{"ph":1e999}\n': ("ok", None),
        '{"note":"' + "x" * 50_000 + '","ph":0}': ("ok", 0),
        '{"ph":NaN}': ("malformed", None),
        '{"ph":07}': ("malformed", None),
        "{'ph':7}": ("malformed", None),
        '{"ph":7,}': ("malformed", None),
        '[{"ph":7}]': ("malformed", None),
        '{"ph":7} ok': ("malformed", None),
        '{"ph":7}]}': ("malformed", None),
        '{"ph":7},{"marker":true}]}': ("malformed", None),
    }
    lines = [
        {"line_id": i, "tray_id": 1, "ts": at(0), "payload": text}
        for i, text in enumerate(cases)
    ]
    parsed = collect_by_key(
        parse_lines(spark.createDataFrame(make_arrow_table("sensor_lines", lines))),
        "line_id",
    )
    assert [(parsed[i]["status"], parsed[i]["ph"]) for i in range(len(cases))] == list(
        cases.values()
    )


def test_file_tree_round_trip_preserves_paths_and_content(spark, tmp_path):
    files = {
        "_DSC1.JPG": b"1",
        ".hidden": b"2",
        "a/empty.png": b"",
        'a/b/c/d/50%+ "é":[1].gz': b"3",
    }
    write_files(
        create_local_table(spark, "path string, content binary", files.items()),
        str(tmp_path),
    )
    assert {name: (tmp_path / name).read_bytes() for name in files} == files
    assert dict(read_files(spark, f"file://{tmp_path}").collect()) == files
    top_level_df = read_files(
        spark, str(tmp_path), "path <> '.hidden'", recursive=False
    )
    assert dict(top_level_df.collect()) == {"_DSC1.JPG": b"1"}


def test_writes_reject_overwrites_and_path_traversal(spark, tmp_path):
    folder = Folder.at(spark, str(tmp_path))
    folder.write("a", b"first")
    folder.write("a", b"first")
    with pytest.raises(FileExistsError):
        folder.write("a", b"second")
    for name in ("../a", "/a", "b/../../a"):
        with pytest.raises(ValueError):
            folder.write(name, b"")
    with pytest.raises(AnalysisException):
        write_table(spark.range(1), str(tmp_path))


def test_build_once_reruns_interrupted_build_and_reuses_completed_build(
    spark, tmp_path
):
    def crash(folder):
        raise InterruptedError(folder)

    with pytest.raises(InterruptedError):
        build_once(spark, str(tmp_path), crash)
    build_dirs = []
    assert build_once(spark, str(tmp_path), build_dirs.append) == build_dirs[0]
    assert build_once(spark, str(tmp_path), crash) == build_dirs[0]


def test_versioned_appends_are_idempotent_and_atomic(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert not table.exists()
    table.append(spark.range(0, 2, 1, 1), version=0)
    table.append(spark.range(2, 3, 1, 1), version=1)
    table.append(spark.range(2, 3, 1, 1), version=1)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(spark.range(0, 1, 1, 1).selectExpr("1 DIV id AS id"))
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2]
    assert table.read(before=1).count() == 2
    table.replace(spark.range(9, 10, 1, 1))
    assert [row.id for row in table.read().collect()] == [9]


def test_upserts_keep_latest_row_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], newest_by=["time"], max_pending=2)
    for value, (key, time) in enumerate([("a", 5), ("b", 1), ("a", 4), ("b", 1)]):
        table.upsert(
            create_local_table(
                spark, "key string, time int, value int", [(key, time, value)]
            )
        )
    assert sorted(map(tuple, table.read().collect())) == [("a", 5, 0), ("b", 1, 3)]
    assert len(table.current_folders()) == 2


def test_workspace_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert workspace.new_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
