"""Run one corpus operator over a source folder, and show or save its report."""

import argparse
from collections.abc import Sequence

from quayside.llm.exact_dedup import exact_duplicates
from quayside.llm.importance import quality_resampling
from quayside.llm.language import language_predictions
from quayside.llm.line_dedup import deduplicated_lines
from quayside.llm.mixing import source_mix
from quayside.llm.pieces import piece_round_trip
from quayside.llm.quality_rules import quality_verdicts
from quayside.llm.sharding import document_shards
from quayside.llm.simhash import near_duplicates
from quayside.llm.substring_dedup import repeated_passages
from quayside.session import build_session

REPORTS = (
    quality_resampling,
    quality_verdicts,
    language_predictions,
    exact_duplicates,
    near_duplicates,
    deduplicated_lines,
    repeated_passages,
    source_mix,
    document_shards,
    piece_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report selected on the command line."""
    parser = argparse.ArgumentParser(prog="quayside.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="REPORT", required=True)
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--source-dir",
            required=True,
            help="folder of documents.parquet and labels.parquet",
        )
        subparser.add_argument(
            "--output",
            help="new folder to save the result in as Parquet, instead of showing it",
        )
        subparser.set_defaults(report=report)
    options = parser.parse_args(argv)
    result_df = options.report(
        build_session(f"quayside {options.report.__name__}"), options.source_dir
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
