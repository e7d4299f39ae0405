"""Memory that the steps on whole texts take beside the texts themselves."""

import os
import subprocess
import sys
import tracemalloc

import pyarrow as pa

from strata.llm.mixing import with_word_counts
from strata.llm.similarity_join import _often_shared
from strata.llm.toxicity import train_toxicity_model
from strata.llm.words import hashed_words


def peak_of(call) -> int:
    tracemalloc.start()
    try:
        call()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_hashing_words_takes_a_few_times_the_text():
    text = "some words of a long text " * 300_000
    assert peak_of(lambda: hashed_words(pa.array([text]))) < 12 * len(text)


def test_counting_shingles_takes_a_few_times_the_texts():
    texts = pa.record_batch({"text": [f"text {i} has some words " * 500 for i in range(1_300)]})
    assert peak_of(lambda: list(_often_shared(iter([texts])))) < 5 * texts.nbytes


def test_words_have_the_same_hash_wherever_they_stand():
    long = "x" * 600_000  # longer than what is hashed at a time
    words = hashed_words(pa.array([f"{long} one " + "two " * 300_000 + f"one {long}", None, "one"]))
    assert words.first.tolist() == [0, 300_004, 300_004, 300_005]
    assert words.hashes[0] == words.hashes[300_003]
    assert words.hashes[1] == words.hashes[300_002] == words.hashes[-1]
    assert len(set(words.hashes.tolist())) == 3


def test_counts_of_all_features_stay_off_the_driver(spark):
    # Made-up labels: texts with "bad" are toxic.
    rows = [(i, f"text {i} is {'bad' if i % 4 == 0 else 'fine'}", int(i % 4 == 0)) for i in range(80)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert peak_of(lambda: train_toxicity_model(labelled)) < 16 << 20


def test_tokenising_starts_no_threads():
    code = """if True:
        import os
        import pyarrow as pa
        from strata.llm import token_files
        encode = token_files._Encoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER), 0)
        before = len(os.listdir("/proc/self/task"))
        encode(pa.array([f"text {i}" for i in range(1000)]))
        print(len(os.listdir("/proc/self/task")) - before)
    """
    clean = {name: value for name, value in os.environ.items() if name != "TOKENIZERS_PARALLELISM"}
    done = subprocess.run([sys.executable, "-c", code], env=clean, capture_output=True, text=True, check=True)
    assert done.stdout.strip() == "0"


def test_words_of_many_texts_in_one_batch_are_counted(spark):
    docs = spark.createDataFrame([(i, "a b " * i) for i in range(2_500)], "doc_id long, text string").coalesce(1)
    assert [r.size for r in with_word_counts(docs).orderBy("doc_id").collect()] == [2 * i for i in range(2_500)]
