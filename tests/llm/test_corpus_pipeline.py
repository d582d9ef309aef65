import os
import re

import corpus_pipeline
from rechargewatch.llm.tables import documents


def test_all_stages_over_a_small_corpus(spark, tokenizer_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    before = {r.doc_id: r.text for r in documents(spark, folder).collect()}
    rows = corpus_pipeline.run(spark, folder).collect()
    after = {r.doc_id: bytes(r.decoded).decode() for r in rows}
    assert 0 < len(after) == len(rows) and after.keys() <= before.keys()
    assert all(len(before[i].split()) >= corpus_pipeline.quality_rules.MIN_WORDS for i in after)
    assert not any(re.search(r"[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z0-9]", text) for text in after.values())
    clean = [i for i in after if not re.search(r"[0-9@]", before[i])]
    assert all(after[i] == before[i] for i in clean)
