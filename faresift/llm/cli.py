"""Command-line interface: ``python -m faresift.llm COMMAND INPUT OUTPUT``, each with ``--help``.

Each command reads one Parquet table and writes a table or a model to a directory that does not
already contain one. Commands that return documents preserve their columns, so they can be chained.
"""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from faresift.llm import persistence
from faresift.llm.language import LanguageModel, fit_languages, identify_languages
from faresift.llm.metric_tree import MetricForest
from faresift.llm.mixing import SourceMix, named_weights
from faresift.llm.multi_index import MultiIndex
from faresift.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from faresift.llm.packing import assemble_sequences, pack
from faresift.llm.pii import Tagger, fit_tagger, mask_personal_data
from faresift.llm.repeated_passages import remove_repeated_passages
from faresift.llm.secrets import mask_secrets
from faresift.llm.url_filter import extract_alias_links, judge_urls
from faresift.session import build_session

Arguments = argparse.Namespace
Job = Callable[[DataFrame, Arguments], DataFrame | persistence.Model]


def _mask_secrets(docs: DataFrame, arguments: Arguments) -> DataFrame:
    """Replace the credentials in documents, also encoded ones, by placeholders."""
    return mask_secrets(docs)


def _fit_tagger(sentences: DataFrame, arguments: Arguments) -> Tagger:
    """Learn kinds of personal data from sentences with labelled spans."""
    return fit_tagger(sentences, arguments.max_rows)


def _mask_personal_data(docs: DataFrame, arguments: Arguments) -> DataFrame:
    """Replace the personal data in documents by placeholders."""
    model_path = arguments.model
    tagger = (
        persistence.load(docs.sparkSession, model_path, Tagger)
        if model_path
        else fit_tagger()
    )
    everywhere = tagger.everywhere or arguments.everywhere
    return mask_personal_data(docs, replace(tagger, everywhere=everywhere))


def _fit_languages(docs: DataFrame, arguments: Arguments) -> LanguageModel:
    """Learn the languages of documents that have a lang."""
    return fit_languages(docs, rows_per_language=arguments.rows_per_language)


def _identify_languages(docs: DataFrame, arguments: Arguments) -> DataFrame:
    """Add the predicted language and its score to documents."""
    model = persistence.load(docs.sparkSession, arguments.model, LanguageModel)
    return identify_languages(docs, model)


def _drop_near_duplicates(docs: DataFrame, arguments: Arguments) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(
        docs, SimilarityConfig(arguments.words, arguments.percent)
    )


def _remove_passages(docs: DataFrame, arguments: Arguments) -> DataFrame:
    """Give each document's repeated passages and the bytes that are left without them."""
    return remove_repeated_passages(docs, arguments.window)


def _mix(docs: DataFrame, arguments: Arguments) -> DataFrame:
    """Leave out or repeat documents until their sources have the wanted weights."""
    weighting = named_weights(dict(arguments.weights), arguments.others)
    return SourceMix(docs, weighting, arguments.share, arguments.max_passes).documents()


def _pack(docs: DataFrame, arguments: Arguments) -> DataFrame:
    """Turn documents into training sequences of one length."""
    segments = pack(docs, arguments.tokenizer, arguments.length, arguments.end_id)
    return assemble_sequences(segments, arguments.length, pad_id=arguments.end_id)


def _filter_urls(pages: DataFrame, arguments: Arguments) -> DataFrame:
    """Allow or block pages by rules that also reach their aliases."""
    reader = pages.sparkSession.read
    links = extract_alias_links(pages)
    if arguments.redirects:
        links = links.union(reader.parquet(arguments.redirects).select(links.columns))
    return judge_urls(pages, reader.parquet(arguments.rules), links)


def _index(embeddings: DataFrame, arguments: Arguments) -> MetricForest | MultiIndex:
    """Index embeddings for later searches."""
    return (MetricForest if arguments.exact else MultiIndex).build(embeddings)


def _search(queries: DataFrame, arguments: Arguments) -> DataFrame:
    """Find the neighbours of embeddings in an index."""
    index = persistence.load(
        queries.sparkSession, arguments.index, MetricForest, MultiIndex
    )
    return index.search(queries, arguments.k)


def _parse_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="faresift.llm", description="Corpus jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, job: Job) -> Callable:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input", help="Parquet table to read")
        subparser.add_argument("output", help="folder to write")
        return subparser.add_argument

    add_command("mask-secrets", _mask_secrets)

    add_option = add_command("fit-tagger", _fit_tagger)
    add_option(
        "--max-rows", type=int, default=5000, help="bound on the training sample"
    )

    add_option = add_command("mask-personal-data", _mask_personal_data)
    add_option("--model", help="output of fit-tagger, instead of the built-in tagger")
    add_option(
        "--everywhere",
        action="store_true",
        help="also label text far from digits and titles",
    )

    add_option = add_command("fit-languages", _fit_languages)
    add_option(
        "--rows-per-language",
        type=int,
        default=2000,
        help="bound on the training sample",
    )

    add_option = add_command("identify-languages", _identify_languages)
    add_option("--model", required=True, help="output of fit-languages")

    add_option = add_command("drop-near-duplicates", _drop_near_duplicates)
    add_option(
        "--words",
        type=int,
        default=SimilarityConfig.n_words,
        help="length of a shingle",
    )
    add_option(
        "--percent",
        type=int,
        default=SimilarityConfig.percent,
        help="least share of common shingles",
    )

    add_option = add_command("remove-passages", _remove_passages)
    add_option("--window", type=int, default=400, help="bytes of the shortest passage")

    add_option = add_command("mix", _mix)
    add_option(
        "--weights",
        type=_parse_weight,
        nargs="+",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    add_option(
        "--others",
        type=float,
        default=0.0,
        help="weight of each source that is not named",
    )
    add_option(
        "--share", type=float, default=1.0, help="size of the mix relative to the input"
    )
    add_option(
        "--max-passes", type=int, default=3, help="how often a document may be taken"
    )

    add_option = add_command("pack", _pack)
    add_option("--tokenizer", required=True, help="JSON file of the tokenizers library")
    add_option("--length", type=int, default=1024, help="tokens per sequence")
    add_option(
        "--end-id", type=int, default=0, help="token that ends a document and pads"
    )

    add_option = add_command("judge-urls", _filter_urls)
    add_option("--rules", required=True, help="Parquet table of host, path and action")
    add_option(
        "--redirects", help="Parquet table of url and target, such as a crawler's log"
    )

    add_option = add_command("index", _index)
    add_option(
        "--exact",
        action="store_true",
        help="for exact inner products, not approximate cosines",
    )

    add_option = add_command("search", _search)
    add_option("--index", required=True, help="output of index")
    add_option("-k", type=int, default=10, help="neighbours per query")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected by the command-line arguments."""
    arguments = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    result = arguments.job(spark.read.parquet(arguments.input), arguments)
    if isinstance(result, DataFrame):
        result.write.parquet(arguments.output)
        print(
            f"{spark.read.parquet(arguments.output).count()} rows are in {arguments.output}"
        )
    else:
        persistence.save(spark, result, arguments.output)
        print(f"the {type(result).__name__} is in {arguments.output}")
