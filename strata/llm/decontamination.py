"""Benchmark decontamination by templates, in SQL expressions.

Texts are brought to canonical forms in which numbers, names and units are typed
placeholders. As a capital at the start of a sentence may or may not begin a name, there
are two forms: one that takes such words literally and one that takes them for names.
Windows of a form's words are joined with those of the benchmark by hash. Windows that match in a row are then checked slot by slot: a question counts as
leaked when each value in its slots is the benchmark's or replaced by one other value
throughout (a re-parameterised question), or when enough of it is copied word for word,
whatever was edited in the rest. Questions shorter than a window are looked for word for
word, as one window of their own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strata.llm.storage import stored, table

WINDOW_WORDS = 8
#: A leak covers so many words of an item in one run, or half of a shorter item.
LEAST_WORDS = 13
#: Benchmark windows in one broadcast; a larger benchmark is joined in several blocks.
WINDOWS_PER_BLOCK = 1_000_000
UNITS = ("mm cm m km kg g mg lb oz ml l s min h hour hours day days week weeks year years mile miles foot feet "
         "inch inches meter meters metre metres gram grams litre litres liter liters dollar dollars euro euros "
         "cent cents percent degrees kmh mph").split()
NAME, NUMBER, UNIT, JOINT = "\ue000", "\ue001", "\ue002", "\ue003"  # private-use characters, taken out of the texts first
SPACES = r"[\x20\x09-\x0D]+"
#: The canonical forms: names only within sentences, or every capitalised word and neighbouring ones as one name.
INNER_NAMES, ALL_NAMES = 0, 1
CAPITALISED = r"\p{Lu}(?:[\p{L}\p{M}'’-]*\p{Ll}|\.)"  # also an initial
WORD_START = rf"(?<![\p{{L}}\p{{M}}\p{{N}}{JOINT}]|[\p{{L}}\p{{M}}\p{{N}}]['’-])"


def canonical_words(docs: DataFrame, text: str) -> DataFrame:
    """One row per text and canonical form, `_form`, in place of the text.

    Adds `_values`, the words without punctuation, and `_template`, the same words in lower
    case with placeholders for names, numbers, and units behind a number. INNER_NAMES has a
    name at each capital after a word or comma; ALL_NAMES at each capitalised word, and
    takes capitalised words with only blanks between them as one.
    """
    clean = docs.withColumn("_clean", F.translate(F.coalesce(F.col(text), F.lit("")), NAME + NUMBER + UNIT + JOINT, "")).drop(text)
    # Each pattern begins with what is rare in a text, so that most places are passed over at once.
    inner = F.regexp_replace("_clean", r" (?=\p{Lu}\p{Ll})(?<=[\p{Ll}\p{N},;] )", f" {NAME}")
    joined = F.regexp_replace("_clean", rf"(?=\p{{Lu}}){WORD_START}({CAPITALISED}) +(?={CAPITALISED})", f"$1{JOINT}")
    every = F.regexp_replace(joined, rf"(?=\p{{Lu}}){WORD_START}(?=\p{{Lu}}(?:[\p{{L}}\p{{M}}'’-]*\p{{Ll}}|\.{JOINT}))", NAME)
    marked = clean.select(*[c for c in docs.columns if c != text], F.posexplode(F.array(inner, every)).alias("_form", "_marked"))
    plain = marked.withColumn("_plain", F.btrim(F.regexp_replace("_marked", rf"[^\p{{L}}\p{{M}}\p{{N}}\s{NAME}{JOINT}]+", ""),
                                                F.lit(" \t\n\x0b\f\r"))).drop("_marked")
    numbered = F.regexp_replace(F.regexp_replace("_plain", rf"{NAME}\S+", NAME), r"\p{N}[\p{L}\p{M}\p{N}]*", NUMBER)
    template = F.regexp_replace(F.lower(numbered), rf"{NUMBER}(\s)(?:{'|'.join(UNITS)})(?!\S)", f"{NUMBER}$1{UNIT}")
    return (plain.withColumn("_template", F.split(template, SPACES)).withColumn("_values", F.split("_plain", SPACES))
            .drop("_plain"))


def _with_windows(rows: DataFrame) -> DataFrame:
    """Adds `_windows`, the hash of every window of WINDOW_WORDS template words, made of hashes of 2 and 4 words."""
    return (rows.withColumn("_two", F.expr("transform(_template, (word, i) -> xxhash64(word, get(_template, i + 1)))"))
            .withColumn("_four", F.expr("transform(_two, (two, i) -> xxhash64(two, get(_two, i + 2)))"))
            .withColumn("_windows", F.expr(f"""
                transform(slice(_four, 1, greatest(size(_four) - {WINDOW_WORDS - 1}, 0)),
                          (four, i) -> xxhash64(four, get(_four, i + 4), _form))"""))
            .drop("_two", "_four"))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """One row per window of each `item_id`, `_text` and form: its hash, place and the values of its words."""
    return (_with_windows(canonical_words(benchmark, "_text"))
            .select("item_id", "_form", F.col("_template").alias("_item_template"), F.size("_windows").alias("_item_windows"),
                    F.col("_values").alias("_item_all"), F.posexplode_outer("_windows").alias("_item_at", "_hash"))
            .select("item_id", "_form", "_hash", "_item_at", "_item_windows",
                    F.slice("_item_template", F.col("_item_at") + 1, WINDOW_WORDS).alias("_item_words"),
                    F.slice("_item_all", F.col("_item_at") + 1, WINDOW_WORDS).alias("_item_values")))


def _without_shared_start(slot: Column) -> Column:
    """The slot without a first word that both of its names have: If Tom, If Ann -> Tom, Ann."""
    old, new = slot.old, slot.new
    shared = (F.contains(old, F.lit(JOINT)) & F.contains(new, F.lit(JOINT))
              & (F.substring_index(old, JOINT, 1) == F.substring_index(new, JOINT, 1)))
    rest = [F.when(shared, F.concat(F.lit(NAME), F.substr(x, F.instr(x, JOINT) + 1))).otherwise(x) for x in (old, new)]
    return F.struct(rest[0].alias("old"), rest[1].alias("new"))


def _short_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """Documents and the items of fewer than WINDOW_WORDS words that they contain word for word.

    Both have their text in `_text`. Returns `_doc`, `item_id` and `_n`, the words of the item,
    also repeatedly; None if there are no such items.
    """
    plain = F.regexp_replace(F.lower(F.coalesce("_text", F.lit(""))), r"[^\p{L}\p{M}\p{N}\s]+", "")
    words = F.split(F.btrim(plain, F.lit(" \t\n\x0b\f\r")), SPACES).alias("_words")
    items = (benchmark.select("item_id", words).where((F.size("_words") < WINDOW_WORDS) & (F.col("_words")[0] != ""))
             .select("item_id", F.size("_words").alias("_n"), F.xxhash64("_words").alias("_hash")))
    items = stored(items, "short-items")
    lengths = {row._n: row["count"] for row in items.groupBy("_n").count().collect()}  # below WINDOW_WORDS
    if not lengths:
        return None
    windows = [F.expr(f"""transform(slice(_words, 1, greatest(size(_words) - {n - 1}, 0)),
                                    (word, i) -> xxhash64(slice(_words, i + 1, {n})))""") for n in sorted(lengths)]
    few = sum(lengths.values()) <= WINDOWS_PER_BLOCK
    return (docs.select("_doc", words).select("_doc", F.explode_outer(F.array_distinct(F.flatten(F.array(*windows)))).alias("_hash"))
            .join(F.broadcast(items) if few else items, "_hash").select("_doc", "item_id", "_n"))


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every pair of a document and a benchmark item that it contains.

    Returns the document's id, `item_id`, `matched_words` (words of the longest match),
    `changed_slots` (slot values that the document replaces) and `kind`: `verbatim`,
    `reparameterised`, or `edited` if values are replaced in some places only and the windows
    with unchanged values suffice for a match by themselves. A match covers at least
    LEAST_WORDS words in step with the item, or half of the item if that is less; a name of
    several words may count as one. Items of fewer than WINDOW_WORDS words match only as a
    whole and verbatim, down to a single word. Null and empty texts match nothing; a repeated document id is treated as one document.
    """
    docs = docs.select(F.col(id_column).alias("_doc"), F.col(text).alias("_text"))
    benchmark = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("_text"))
    items = stored(benchmark_windows(benchmark), "benchmark-windows")
    blocks = -(-items.count() // WINDOWS_PER_BLOCK)
    windows = (_with_windows(canonical_words(docs, "_text"))
               .select("_doc", "_values", F.posexplode_outer("_windows").alias("_at", "_hash")))
    found = None
    for block in range(max(blocks, 1)):
        part = items.where(F.pmod(F.xxhash64("_hash"), F.lit(max(blocks, 1))) == block)
        matched = (windows.join(F.broadcast(part), "_hash")  # WINDOWS_PER_BLOCK rows, give or take
                   .select("_doc", "item_id", "_form", "_item_at", "_item_windows", (F.col("_at") - F.col("_item_at")).alias("_shift"),
                           F.expr(f"""filter(transform(_item_words, (word, i) -> struct(
                                          get(_item_values, i) AS old, get(_values, _at + i) AS new,
                                          word IN ('{NAME}', '{NUMBER}', '{UNIT}') AS slot)), x -> x.slot)""").alias("_slots"))
                   .withColumn("_slots", F.transform("_slots", _without_shared_start)))
        found = matched if found is None else found.unionByName(matched)
    # In step: the same shift between the places in the document and in the item.
    unchanged = F.forall("_slots", lambda x: x.old == x.new)
    runs = (found.groupBy("_doc", "item_id", "_form", "_shift")
            .agg(F.size(F.collect_set("_item_at")).alias("_matched"), F.first("_item_windows").alias("_item_windows"),
                 F.size(F.collect_set(F.when(unchanged, F.col("_item_at")))).alias("_copied"),
                 F.array_distinct(F.flatten(F.collect_set("_slots"))).alias("_slots")))
    replaced = F.filter("_slots", lambda x: x.old != x.new)
    consistent = F.size(F.array_distinct(F.transform("_slots", lambda x: x.old))) == F.size("_slots")
    least = F.least(F.lit(LEAST_WORDS - WINDOW_WORDS + 1), F.ceil(F.col("_item_windows") / 2))
    leaked = (F.col("_copied") >= least) | ((F.col("_matched") >= least) & consistent)
    # ALL_NAMES counts only for pairs that INNER_NAMES does not find.
    matches = runs.where(leaked).select("_doc", "item_id", F.struct(
        (F.col("_form") == INNER_NAMES).alias("inner"),
        (F.col("_matched") + WINDOW_WORDS - 1).alias("words"), (-F.size(replaced)).alias("changed"), consistent.alias("consistent")).alias("_match"))
    short = _short_copies(docs, benchmark)
    if short is not None:
        matches = matches.unionByName(short.select("_doc", "item_id", F.struct(
            F.lit(True).alias("inner"), F.col("_n").alias("words"), F.lit(0).alias("changed"), F.lit(True).alias("consistent")).alias("_match")))
    return (matches.groupBy("_doc", "item_id").agg(F.max("_match").alias("_best"))
            .select(F.col("_doc").alias(id_column), "item_id", F.col("_best.words").cast("long").alias("matched_words"),
                    (-F.col("_best.changed")).cast("long").alias("changed_slots"),
                    F.when(F.col("_best.changed") == 0, "verbatim").when(F.col("_best.consistent"), "reparameterised")
                    .otherwise("edited").alias("kind")))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, verbatim or with other names and numbers."""
    return leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
