import pytest
from pyspark.errors import AnalysisException

from moodstream.llm import __main__ as command_line
from moodstream.llm.chat import parse_turns
from moodstream.llm.queries import TOKENIZER_FILE
from moodstream.llm.token_files import read_token_files
from tests.building import write_table
from tests.llm.corpora import DOCUMENT_SCHEMA


@pytest.fixture
def run_job(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)

    def run(job, *cli_args):
        command_line.main([job, str(tmp_path), str(tmp_path / "result"), *cli_args])
        return str(tmp_path / "result")

    return run


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert {"token_files", *(job.__name__ for job in command_line.TABLE_JOBS)} <= set(
        capsys.readouterr().out.split()
    )


def test_job_writes_table_and_fails_if_output_exists(spark, tmp_path, run_job):
    # Synthetic chat turns.
    turns = [(1, 1, "assistant", "lo"), (1, 0, "user", "ka")]
    write_table(
        tmp_path / "conversations.parquet",
        "conv_id BIGINT, turn INT, role STRING, text STRING",
        turns,
    )
    (formatted_row,) = spark.read.parquet(run_job("chat_texts")).collect()
    assert parse_turns(formatted_row.text) == [("user", "ka"), ("assistant", "lo")]
    with pytest.raises(AnalysisException, match="already exists"):
        run_job("chat_texts")


def test_token_files_end_each_document_with_given_eos_id(
    spark, tmp_path, run_job, tokenizers_folder
):
    write_table(
        tmp_path / "documents.parquet",
        DOCUMENT_SCHEMA,
        [(2, "the", None, None, 3), (1, None, None, None, 0)],
    )
    folder = run_job(
        "token_files",
        "--tokenizer",
        str(tokenizers_folder / TOKENIZER_FILE),
        "--end-id",
        "7",
    )
    token_rows = sorted(read_token_files(spark, folder).collect())
    assert [
        (row.doc_id, row.start, row.n_tokens, row.ids[-1]) for row in token_rows
    ] == [(1, 0, 1, 7), (2, 1, 2, 7)]
