"""Command-line interface for the corpus operators.

Each subcommand runs one operator and exposes its parameters as options. Input tables are passed as
Parquet paths, and the result is written to a directory that must not already exist.
"""

import argparse
from collections.abc import Callable, Sequence
from inspect import Parameter, getdoc, signature

from pyspark.sql import DataFrame, SparkSession

from tillstream import filesystem
from tillstream.llm import top_k
from tillstream.llm.decontamination import drop_contaminated, find_contamination
from tillstream.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tillstream.llm.licenses import scan_licenses
from tillstream.llm.line_dedup import drop_repeated_lines
from tillstream.llm.pieces import decode_pieces, encode_pieces
from tillstream.llm.substring_dedup import remove_repeats
from tillstream.llm.token_counts import count_tokens
from tillstream.llm.toxicity import ToxicityModel, drop_toxic, train_toxicity
from tillstream.llm.url_filter import judge_captures
from tillstream.plans.scratch import scratch_scope


def _build_index(vectors: DataFrame) -> DataFrame:
    """Build a bit-sliced index from `vec_id` and `embedding`."""
    return top_k.build_index(top_k.quantise(vectors))


def _search(
    index: DataFrame, queries: DataFrame, k: int, skip_own: bool = True
) -> DataFrame:
    """Return the top `k` indexed vectors by inner product for each query (`vec_id`, `embedding`)."""
    return top_k.search(index, top_k.quantise(queries), k, skip_own)


COMMANDS: dict[str, Callable[..., DataFrame | ToxicityModel]] = {
    "filter-urls": judge_captures,
    "train-toxicity": train_toxicity,
    "drop-toxic": drop_toxic,
    "scan-licenses": scan_licenses,
    "drop-repeated-lines": drop_repeated_lines,
    "group-near-duplicates": near_duplicate_groups,
    "pair-near-duplicates": similar_pairs,
    "drop-near-duplicates": drop_near_duplicates,
    "remove-repeats": remove_repeats,
    "find-contamination": find_contamination,
    "drop-contaminated": drop_contaminated,
    "encode": encode_pieces,
    "decode": decode_pieces,
    "count-tokens": count_tokens,
    "index": _build_index,
    "search": _search,
}
# Readers that load an argument from a path, keyed by parameter type.
_READERS = {
    DataFrame: lambda spark, path: spark.read.parquet(path),
    ToxicityModel: ToxicityModel.load,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tillstream.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, operator in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=getdoc(operator).splitlines()[0], description=getdoc(operator)
        )
        for parameter in signature(operator).parameters.values():
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"), **_argparse_kwargs(parameter)
            )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="PATH",
            help="a new folder for the result",
        )
    return parser


def _argparse_kwargs(parameter: Parameter) -> dict:
    if parameter.annotation in _READERS:
        return {"required": True, "metavar": "PATH"}
    if parameter.default is Parameter.empty:
        return {"required": True, "type": parameter.annotation}
    optional_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if parameter.annotation is bool:
        return optional_kwargs | {"action": argparse.BooleanOptionalAction}
    return optional_kwargs | {"type": parameter.annotation}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in a session configured by `spark-submit` or Spark's defaults."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    output = options.pop("output")
    spark = SparkSession.builder.appName(f"tillstream {name}").getOrCreate()
    if filesystem.exists(spark, output):
        raise FileExistsError(output)
    for parameter in signature(COMMANDS[name]).parameters.values():
        if reader := _READERS.get(parameter.annotation):
            options[parameter.name] = reader(spark, options[parameter.name])
    with scratch_scope(spark):
        result = COMMANDS[name](**options)
        if isinstance(result, ToxicityModel):
            result.save(spark, output)
        else:
            result.write.parquet(output)
