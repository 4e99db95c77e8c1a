from tallyhouse.llm.__main__ import main
from tests.llm.corpus import write_corpus


def test_jobs_write_results_and_files(spark, tmp_path, warehouse):
    documents = [(1, "a b c d e f", None, None, None)]
    pages = [(1, "about:made-up", "<p>")]
    data_dir = write_corpus(tmp_path, documents=documents, pages=pages)
    for job in ("fingerprint_documents", "archive_pages"):
        main([job, data_dir, warehouse.root])
    assert (
        warehouse.read("results/fingerprint_documents").first().distinct_shingles == 2
    )
    assert warehouse.exists(
        f"page_archive/{warehouse.read('results/archive_pages').first().file}"
    )


def test_job_parameters_are_exposed_as_cli_options(spark, tmp_path, warehouse):
    data_dir = write_corpus(
        tmp_path, documents=[(n, "a", None, None, None) for n in range(4)]
    )
    main(["shard_documents", data_dir, warehouse.root, "--shards", "2"])
    rows = warehouse.read("results/shard_documents").collect()
    assert sorted(row.shard for row in rows) == [0, 0, 1, 1]
