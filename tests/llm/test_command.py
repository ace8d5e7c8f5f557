import pytest
from pyspark.errors import AnalysisException

from lotflow.llm.__main__ import main
from tests.llm.support import make_document, write_corpus
from tests.support import collect_tuples


def test_cli_writes_result_and_does_not_overwrite_existing_output(spark, tmp_path):
    # The email address is synthetic.
    data_dir = write_corpus(
        tmp_path,
        documents=[
            make_document(1, "write to someone@example.org"),
            make_document(2, None),
        ],
    )
    output_path = str(tmp_path / "spans")
    main(["personal_data_spans", data_dir, output_path])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["personal_data_spans", data_dir, output_path])
    assert collect_tuples(spark.read.parquet(output_path), "doc_id", "spans") == [
        (1, "email:9:28"),
        (2, ""),
    ]
