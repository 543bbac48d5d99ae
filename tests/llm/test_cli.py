import os
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from inkmeter.llm.cli import main
from tests.compare import assert_rows_equal
from tests.llm.samples import documents


def test_commands_chain_and_do_not_overwrite_output(spark, tmp_path):
    vocabulary_args = [
        "--vocabulary",
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
    ]
    steps = [
        ["drop-copies", "--fold-case"],
        ["drop-lines", "--min-length", "3"],
        ["shard", "--shards", "2"],
    ]
    steps += [["encode", *vocabulary_args], ["decode", *vocabulary_args]]
    documents(
        spark, ["Footer\nfirst", "FOOTER\nFIRST", "Zwölf 😀\nfooter"]
    ).write.parquet(f"{tmp_path}/0")
    for index, step in enumerate(steps):
        main([*step, f"{tmp_path}/{index}", f"{tmp_path}/{index + 1}"])
    result = spark.read.parquet(f"{tmp_path}/{len(steps)}").select("doc_id", "decoded")
    assert_rows_equal(result, [(0, "Footer\nfirst"), (2, "Zwölf 😀")])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["encode", *vocabulary_args, f"{tmp_path}/0", f"{tmp_path}/1"])
