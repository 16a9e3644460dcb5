"""Finding tables by their key columns, and names in decomposed letters."""

import unicodedata

from sightline.functions.text import strip_accents_py
from sightline.sources.catalog import bind_tables, tables_keyed_by


def test_tables_are_found_by_their_key(spark, tmp_path):
    root = str(tmp_path)
    for name, row, columns in (("people", (2001, "a", 5), "nam int, tinh string, n long"), ("sectors", (2001, "a", "farms", 5), "nam int, tinh string, sector string, n long"),
                               ("areas", ("a", 5), "tinh string, n long"), ("keys", (2001, "a"), "nam int, tinh string")):
        spark.createDataFrame([row], columns).write.parquet(f"{root}/{name}.parquet")
    assert list(tables_keyed_by(spark, root, ["nam", "tinh"])) == ["people"]


def test_decomposed_file_names_are_found(spark, tmp_path):
    name = unicodedata.normalize("NFD", "lao động tỉnh")
    assert strip_accents_py(name) == "lao dong tinh"
    spark.range(1).write.parquet(f"{tmp_path}/{name}.parquet")
    assert bind_tables(spark, str(tmp_path), ["lao dong tinh"])["lao dong tinh"]
