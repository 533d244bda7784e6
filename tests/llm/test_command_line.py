"""The command line of the corpus jobs. The pages and files are made up for the tests."""

from tests.llm.corpus import create_df
from tests.support import rows
from tillsight.llm import cli, warc
from tillsight.sources.store import Store


def run(job, folder):
    return cli.main([job, "--data", str(folder), "--out", str(folder / "my results")])


def test_rerun_writes_new_archive_version(spark, tmp_path):
    pages = [(n, f"https://example.com/{n}", "<p>same</p>") for n in (1, 2)]
    schema = {"page_id": "long", "url": "string", "html": "string"}
    create_df(spark, pages, schema).write.parquet(str(tmp_path / "pages.parquet"))
    assert [run("archived_pages", tmp_path) for _ in range(2)] == [0, 0]

    store = Store(spark, tmp_path / "my results")
    report = store.read("results/archived_pages")
    archive_dir = store.location("files/archived_pages")
    assert rows(report, "page_id", "refers_to") == [(1, None), (2, 1)]
    assert (
        archive_dir.endswith("v000002")
        and warc.read_archives(spark, archive_dir).count() == 2
    )


def test_licence_scan_reads_files_table(spark, tmp_path):
    files = [
        (1, "r", "LICENSE", "Released under the MIT License."),
        (2, "r", "src/a.py", "pass"),
    ]
    schema = {
        "doc_id": "long",
        "repository": "string",
        "path": "string",
        "text": "string",
    }
    create_df(spark, files, schema).write.parquet(str(tmp_path / "files.parquet"))
    assert run("file_licences", tmp_path) == 0
    result_df = Store(spark, tmp_path / "my results").read("results/file_licences")
    assert rows(result_df, "doc_id", "licence") == [(1, "MIT"), (2, "MIT")]


def test_missing_table_is_reported_and_nothing_is_written(spark, tmp_path, capsys):
    assert run("archived_pages", tmp_path) == 1
    assert "'pages' was not found" in capsys.readouterr().err
    assert Store(spark, tmp_path / "my results").is_empty()
