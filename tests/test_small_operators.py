import os

from retention.operators.cleaning import drop_identifiers, fit_label_encoding, label_encode, page, select_top
from retention.sources.files import read_best_stage, read_csv, write_stage


def test_csv_latin1_fallback(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    # Made-up files: one UTF-8, one Latin-1 encoded with accented names.
    (folder / "a.csv").write_bytes("Name,Value\nJosé,1\n".encode("utf-8"))
    (folder / "b.csv").write_bytes("Name,Value\nRenée,2\nMüller,3\n".encode("latin-1"))
    rows = {r.Name: r.Value for r in read_csv(spark, str(folder)).collect()}
    assert rows == {"José": 1, "Renée": 2, "Müller": 3}


def test_stages_and_best_stage(spark, tmp_path):
    df = spark.createDataFrame([(1, 0), (2, 1)], "CustomerId long, Exited long")
    root = str(tmp_path)
    write_stage(df, root, "cleaned")
    assert read_best_stage(spark, root).count() == 2
    write_stage(df.withColumn("f", df.CustomerId * 2), root, "features")
    assert "f" in read_best_stage(spark, root).columns
    assert os.path.isdir(os.path.join(root, "features"))


def test_identifiers_encoding_selection_paging(spark):
    df = spark.createDataFrame([(1, 10, "A", "France", 0.9), (2, 11, "B", "Spain", 0.2), (3, 12, "C", "Mars", 0.9)],
                               "RowNumber long, CustomerId long, Surname string, Geography string, p double")
    assert drop_identifiers(df, keep_key="CustomerId").columns == ["CustomerId", "Geography", "p"]
    vocab = fit_label_encoding(df.where("Geography != 'Mars'"), "Geography")
    codes = [r.c for r in df.select(label_encode("Geography", vocab).alias("c")).orderBy("RowNumber").collect()]
    assert vocab == ["France", "Spain"] and codes == [0, 1, 0]
    ranking = spark.createDataFrame([("p", 1), ("Geography", 2)], "feature string, rank int")
    assert select_top(df, ranking, 1).columns == ["CustomerId", "p"]
    first = [r.CustomerId for r in page(df, "p", ascending=False, number=1, size=2).collect()]
    second = [r.CustomerId for r in page(df, "p", ascending=False, number=2, size=2).collect()]
    assert first == [10, 12] and second == [11]
