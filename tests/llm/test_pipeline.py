"""The five stages of the corpus pipeline in a row, on odd rows and on an empty table. All texts are made up."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from encore.llm import token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, hits int"
LEAKED = "this exact passage of more than ten words stands in the benchmark too"


def prose(seed):
    rng = random.Random(seed)
    words = ["river", "stone", "walked", "slowly", "towards", "evening", "market", "garden", "letters", "winter", "bridge", "singing"]
    return "\n".join(" ".join(rng.choices(words, k=12)).capitalize() + "." for _ in range(6))


def tables(spark, folder, rows):
    def write(name, data, schema):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")

    write("documents", [(i, text, "en", source, len(text or ""), "r", 1) for i, text, source in rows], SCHEMA)
    write("labels", [(i, int("#" not in (text or "#")), 0) for i, text, _ in rows if i is not None], "doc_id long, quality int, toxic int")
    write("benchmark", [(1, LEAKED), (2, None)], "item_id long, text string")
    return str(folder)


def test_stages_in_a_row(spark, tmp_path):
    rows = [(i, prose(i), "abc"[i % 3]) for i in range(60)] + [(100 + i, "### $$$ %%%\n@@ ## 00 !!\n" * 3, "a") for i in range(30)]
    rows += [(200, prose(1), "b"), (201, f"{prose(99)} {LEAKED}", "b"), (202, None, None), (203, "", "a"), (1, prose(1), "b"), (None, prose(300), "c")]
    location = tables(spark, tmp_path, rows)
    docs, kept = spark.read.parquet(f"{location}/documents.parquet"), []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, location).write.parquet(f"{tmp_path}/stage{number}")
        docs = spark.read.parquet(f"{tmp_path}/stage{number}")
        kept.append([r.doc_id for r in docs.collect()])
        assert docs.columns == SCHEMA.replace(",", "").split()[::2] or number == 4, name
    good, single, clean, mixed, written = map(set, kept)
    assert set(range(60)) <= good and not good & set(range(100, 130))
    assert len({1, 200} & single) == 1 and kept[1].count(1) <= 1 and single <= good
    assert clean == single - {201} and mixed <= clean and written == mixed
    assert corpus_pipeline.run(spark, location).count() == len(kept[4])

    text = {i: t for i, t, _ in rows}
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in docs.collect():
        ids = np.array([*plain.encode(text[r.doc_id] or "", add_special_tokens=False).ids, token_files.END_ID], dtype="<u4")
        assert (r.n_tokens, r.ids_crc32) == (len(ids), token_files.zlib.crc32(ids.tobytes()))


@pytest.mark.parametrize("rows", [[], [(None, None, None)] * 3])
def test_nothing_to_keep(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, rows)).count() == 0
