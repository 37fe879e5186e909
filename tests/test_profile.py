from commerce_marts.plans.profile import profile_tables


def test_profile_counts_missing_blank_distinct_and_top_values(spark):
    df = spark.createDataFrame([(1, "a"), (1, "A"), (2, " \t\n"), (None, ""), (2, ""), (2, None)], "k long, t string")
    got = {r.column_name: tuple(r)[2:] for r in profile_tables({"x": df, "y": df.where("k = 9").withColumnRenamed("t", "u").drop("k")}).collect()}
    assert got == {"k": (6, 1, 0, 2, 3), "t": (6, 1, 3, 4, 2), "u": (0, 0, 0, 0, 0)}
