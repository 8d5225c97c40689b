from __future__ import annotations

from changetide.llm.corpus import (
    select_key_and_text,
    deduplicate_by_row_key,
    read_table,
)
from changetide.llm.steps import stored
from changetide.session import session_settings


def test_deduplicate_by_row_key_shuffles_each_side_once(spark, data_dir, capsys):
    docs = read_table(spark, data_dir, "documents")
    keys_df = stored(select_key_and_text(docs).select("row_key"), "keys")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicate_by_row_key(docs, keys_df).explain()
    assert capsys.readouterr().out.count("Exchange") == 2
