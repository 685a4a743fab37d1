from quipu.session import output_root, run_folder, shared_root


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    root = shared_root(spark)
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second
    assert first.startswith(output_root(spark)) and output_root(spark).startswith(root)
    assert run_folder(spark, "job", "/given/place/") == "/given/place"
    assert spark.sparkContext.getCheckpointDir() is not None
