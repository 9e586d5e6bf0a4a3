"""Tests for the text operators' CLI. The credential used here is fake."""

import inspect

import pytest

from scorebook.llm.__main__ import build_parser, main
from scorebook.llm.secret_scan import ScanCache
from scorebook.llm.warc import read_archives
from tests.llm.support import documents
from tests.support import collect_sorted_rows, table


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, [(1, "token=made-up"), (2, "token=made-up"), (3, None)])
    docs.write.parquet(f"{folder}/documents.parquet")
    pages = table(
        spark,
        "page_id bigint, url string, html string",
        [(1, "http://example.org/", "<p>hello</p>")],
    )
    pages.write.parquet(f"{folder}/pages.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "command",
    [
        "languages",
        "toxicity",
        "fingerprints",
        "leaks",
        "lines --min-run 2 --min-words 30",
        "near-duplicates --threshold 0.9",
        "secrets --ledger ledger",
        "likelihood --vocabulary pieces.model",
        "rates --domain topic --flattening 0.3",
        "archive --archives archives",
    ],
)
def test_cli_options_match_job_signature(command):
    options = vars(build_parser().parse_args([*command.split(), "corpus", "result"]))
    assert options.pop("output") == "result"
    assert (
        inspect.signature(options.pop("job"))
        .bind("session", **options)
        .arguments["data_dir"]
        == "corpus"
    )


def test_fingerprints_writes_output_and_refuses_to_overwrite(spark, corpus, tmp_path):
    command = ["fingerprints", corpus, f"{tmp_path}/result"]
    main(command)
    with pytest.raises(SystemExit):
        main(command)
    actual = collect_sorted_rows(
        spark.read.parquet(command[-1]), "doc_id", "fingerprint"
    )
    assert actual == [(1, actual[0][1]), (2, actual[0][1]), (3, [])] and actual[0][1]


def test_repeated_secret_scan_adds_no_cache_entries(spark, corpus, tmp_path):
    for run in ("first", "second"):
        main(["secrets", corpus, f"{tmp_path}/{run}", "--ledger", f"{tmp_path}/ledger"])
        assert collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{run}"), "doc_id", "n_assign"
        ) == [(1, 1), (2, 1), (3, 0)]
        assert ScanCache(spark, f"{tmp_path}/ledger").read().count() == 2


def test_archives_are_written_to_specified_folder(spark, corpus, tmp_path):
    main(["archive", corpus, f"{tmp_path}/index", "--archives", f"{tmp_path}/archives"])
    assert collect_sorted_rows(
        read_archives(spark, f"{tmp_path}/archives"), "payload"
    ) == [(b"<p>hello</p>",)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/index"), "page_id", "record_type"
    ) == [(1, "response")]
