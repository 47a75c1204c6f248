import pytest

from tests.llm.corpora import collect_by_id, documents, read_texts_by_id
from tillstream.llm.cli import COMMANDS, main
from tillstream.llm.queries import PIECE_MODEL


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI subcommand and returns its output directory."""

    def run_command(name, *flags, **options):
        option_args = [
            f"--{key.replace('_', '-')}={value}" for key, value in options.items()
        ]
        main([name, *flags, *option_args, f"--output={tmp_path / name}"])
        return str(tmp_path / name)

    return run_command


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert "--output PATH" in capsys.readouterr().out


def test_encode_round_trips_and_does_not_overwrite_output(spark, run, tmp_path):
    documents(spark, ["one  two", None]).write.parquet(
        docs_path := str(tmp_path / "docs")
    )
    encoded_path = run(
        "encode", "--no-add-bos", docs=docs_path, model_path=PIECE_MODEL, block_bytes=5
    )
    with pytest.raises(FileExistsError):
        run("encode", docs=docs_path, model_path=PIECE_MODEL)
    decoded_df = spark.read.parquet(
        run("decode", encoded=encoded_path, model_path=PIECE_MODEL)
    )
    assert collect_by_id(decoded_df, "decoded", "n_tokens") == {
        0: ("one  two", 4),
        1: ("", 1),
    }


def test_search_finds_nearest_neighbors_in_saved_index(spark, run, tmp_path):
    vectors_df = spark.createDataFrame(
        [(1, [1.0]), (2, [0.5]), (3, [-1.0])], "vec_id long, embedding array<float>"
    )
    vectors_df.write.parquet(vectors_path := str(tmp_path / "vectors"))
    result_df = spark.read.parquet(
        run(
            "search",
            index=run("index", vectors=vectors_path),
            queries=vectors_path,
            k=1,
        )
    )
    assert dict(result_df.select("query_id", "vec_id").collect()) == {1: 2, 2: 1, 3: 2}


def test_saved_toxicity_model_filters_new_corpus(spark, run, tables, tmp_path):
    model_path = run(
        "train-toxicity",
        docs=f"{tables}/documents.parquet",
        labels=f"{tables}/labels.parquet",
    )
    clean_text = read_texts_by_id(tables)[1]
    # Synthetic toxic text for this test.
    documents(spark, [clean_text, f"{clean_text} idiot moron loser"]).write.parquet(
        docs_path := str(tmp_path / "docs")
    )
    assert collect_by_id(
        spark.read.parquet(run("drop-toxic", docs=docs_path, model=model_path)), "text"
    ) == {0: clean_text}
