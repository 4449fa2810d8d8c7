from tracemill.llm.__main__ import build_parser
from tracemill.sources.results import ResultStore


def test_corpus_job_applies_cli_options_and_stores_result(spark, corpus, tmp_path):
    options = [
        "--query-step",
        "250",
        "--k",
        "3",
        "--result-root",
        str(tmp_path),
        "--show",
        "0",
    ]
    args = build_parser().parse_args(["nearest_vectors", corpus, *options])
    args.action(spark, args)
    stored_df = ResultStore(spark, str(tmp_path)).load("nearest_vectors")
    assert sorted(row[:2] for row in stored_df.collect()) == [
        (query_id, rank) for query_id in (0, 250) for rank in (1, 2, 3)
    ]
