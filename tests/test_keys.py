from commerce_marts.functions.keys import category_key, country_key, email_key


def test_white_space_of_any_kind_is_removed_around_keys(spark):
    df = spark.createDataFrame([("\t us\n", "Toys \r", "\nA@b.co\t"), ("\n", "\t", " \r\n"), (None, None, None)], "a string, b string, c string")
    rows = df.select(country_key(df["a"]), category_key(df["b"]), email_key(df["c"])).collect()
    assert [tuple(r) for r in rows] == [("US", "toys", "a@b.co"), ("UNKNOWN", "unknown", None), ("UNKNOWN", "unknown", None)]
