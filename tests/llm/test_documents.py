"""Document operators against plain versions on small made-up rows, with nulls, empty texts, ties and repeated rows."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from zonewise.llm import decontamination, neardup, packing, quality, repeats, rules, secrets, sharding
from zonewise.session import Workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")
NAMES = "the of river stone light Harbour été über signal copper winter garden letter mirror island thunder".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(NAMES) + str(draw.randint(0, 40)) * (draw.random() < 0.5) for _ in range(n))


def made_up_texts() -> list[str | None]:
    base = [prose(i, 60) for i in range(12)]
    near = [b.replace(b.split()[30], "changed", 1) for b in base[:4]]
    shared = prose(99, 30)
    lines = "\n".join([prose(5, 9), prose(6, 8), prose(5, 9), " ", " ", prose(7, 4)])
    return [None, "", "  \n", "one two", *base, *near, base[0], base[0], f"{prose(50, 20)} {shared} {prose(51, 20)}",
            f"{prose(52, 15)} {shared}", lines, "ab" * 300, prose(60, 4000), shared + " " + shared]


@pytest.fixture(scope="module")
def texts():
    return list(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    # Saved as files, and with columns whose names the operators use themselves.
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    rows = [(i, t, None if i % 5 == 0 else "en", "s", i) for i, t in texts]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, component string, n long").repartition(3) \
        .write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def test_near_duplicates_equal_all_pairs(spark, docs, texts, empty):
    sets = {}
    for i, text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = neardup.find_near_duplicates(docs, Workspace(spark), size=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    assert len(set(component.values())) < len(sets) - 3
    kept = neardup.drop_near_duplicates(docs, Workspace(spark))
    assert kept.columns == docs.columns and kept.count() < len(texts)
    assert neardup.find_near_duplicates(empty, Workspace(spark)).count() == 0


def test_blocks_of_a_large_group_lose_no_link(spark, monkeypatch, docs):
    whole = neardup.find_near_duplicates(docs, Workspace(spark)).orderBy("doc_id").collect()
    monkeypatch.setattr(neardup, "BLOCK", 2)
    assert neardup.find_near_duplicates(docs, Workspace(spark)).orderBy("doc_id").collect() == whole


def test_many_near_copies_in_parts_equal_all_pairs(spark, monkeypatch, tmp_path):
    # Made-up chains: each text is like the next one, but the ends of a chain differ; two thirds are near copies of one text.
    words = prose(70, 400).split()
    chain = [" ".join(words[i * 4:i * 4 + 60]) for i in range(30)]
    copies = [" ".join([*words[300:380], f"copy{i}"]) for i in range(60)]
    texts = dict(enumerate(chain + copies))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    sets = {i: {tuple(t.lower().split()[j:j + 4]) for j in range(len(t.split()) - 3)} for i, t in texts.items()}
    component = {i: i for i in sets}
    for _ in range(30):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    monkeypatch.setattr(neardup, "BLOCK", 7)
    found = neardup.find_near_duplicates(spark.read.parquet(f"{tmp_path}/docs"), Workspace(spark), size=4).collect()
    assert {r.doc_id: r.component_id for r in found} == component
    assert len(set(component.values())) == 2


def test_pairs_at_the_threshold_are_found(spark):
    # Made-up pairs that share 24 of 30 shingles, just 80 %, chosen because they agree on few hashes.
    seeds = [5036, 11339, 12228, 13929, 16727, 20043, 22234, 28262, 30099, 34049, 35248]
    texts = [(2 * i + part, " ".join(f"w{seed}x{j}" for j in range(3 * part, 3 * part + 30)))
             for i, seed in enumerate(seeds) for part in (0, 1)]
    found = neardup.find_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), Workspace(spark), size=4).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in texts}


def test_of_a_group_the_least_id_stays(spark, tmp_path):
    texts = [(i, prose(200 + i % 3, 40)) for i in reversed(range(9))]
    spark.createDataFrame(texts, "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/docs")
    kept = neardup.drop_near_duplicates(spark.read.parquet(f"{tmp_path}/docs"), Workspace(spark)).collect()
    assert sorted(r.doc_id for r in kept) == [0, 1, 2]


def test_rows_are_removed_by_place_not_by_id(spark, tmp_path):
    # Made-up rows: an id with two texts, one of them a copy of another document, and a row that comes twice.
    a, b, c = (prose(i, 40) for i in (81, 82, 83))
    spark.createDataFrame([(1, a), (2, a), (2, b), (3, c), (3, c), (None, c)], "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    kept = neardup.drop_near_duplicates(spark.read.parquet(f"{tmp_path}/docs"), Workspace(spark)).collect()
    assert sorted(r.text for r in kept) == sorted([a, b, c])


def test_repeats_equal_a_scan_of_all_strings(spark, docs, texts, empty):
    seen, want = set(), {}
    for i, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    found = repeats.remove_repeats(docs, Workspace(spark)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found} == want
    assert repeats.remove_repeats(empty, Workspace(spark)).count() == 0


def test_strings_of_a_large_anchor_are_compared_one_by_one(spark, monkeypatch, docs):
    whole = repeats.remove_repeats(docs, Workspace(spark)).collect()
    monkeypatch.setattr(repeats, "GROUP_BYTES", 300)
    assert sorted(repeats.remove_repeats(docs, Workspace(spark)).collect(), key=str) == sorted(whole, key=str)


@pytest.mark.parametrize("span", [1, 4])
def test_merged_transforms_sort_like_the_whole(span):
    draw = np.random.default_rng(1)
    shared = draw.integers(1, 4, 200)
    shards = [np.concatenate((draw.integers(1, 4, 100), shared[cut:], draw.integers(1, 4, 100), [0])).astype(np.uint16)
              for cut in (0, 20, 70)]
    orders = [repeats.sort_shard(shard) for shard in shards]
    rows, interval = repeats.merge_transforms([repeats.transform(s, o, span) for s, o in zip(shards, orders)], 100 // span)
    rotations = [tuple(np.roll(s, -i)[:100]) for s, o in zip(shards, orders) for i in o]
    merged = [rotations[i] for i in rows]
    assert merged == sorted(r for r in rotations if rotations.count(r) > 1)
    assert len(set(merged)) == interval[-1] + 1 > 80
    assert all((a == b) == (i == j) for a, b, i, j in zip(merged, merged[1:], interval, interval[1:]))


def test_packing_is_gapless_and_restores_the_tokens(spark, docs, texts, empty):
    tokenizers = pytest.importorskip("tokenizers")
    import os
    exact = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(docs, Workspace(spark), length=256, keep_ids=True).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id][r.start] = r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts:
        ids = [t for start in sorted(pieces[i]) for t in pieces[i][start]]
        assert ids == exact.encode(text or "", add_special_tokens=False).ids + [0]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= sum(r.length for r in rows) / 256 * 1.1 + 1
    assert packing.pack(empty, Workspace(spark)).count() == 0


def test_special_token_strings_are_encoded_like_the_library_does():
    import os
    encoder = packing.load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("a <|endoftext|> b", "日本語 ñandú  \n\n x", "it's 1234 ### ok", "\u0085  z"):
        assert encoder.encode(text).tolist() == encoder.exact.encode(text, add_special_tokens=False).ids


def test_a_very_long_run_of_spaces_is_encoded():
    import os
    encoder = packing.load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "before" + " " * 1_000_001 + "after"
    assert encoder.encode(text).tolist() == encoder.exact.encode(text, add_special_tokens=False).ids


def test_the_corpus_keeps_token_ids(spark, docs):
    rows = corpus_pipeline.sequence_packing(spark, docs, "").collect()
    assert rows and all(r.ids is not None and len(r.ids) == r.length for r in rows)


def test_rule_measures_equal_plain_counts(spark, docs, texts, empty):
    ws = Workspace(spark)
    model = rules.fit_perplexity_model(docs, ws)
    scored = ws.save(docs.select("doc_id", "lang", rules.measured(model).alias("measures")), "measures")
    found = {r.doc_id: r for r in rules.judge(scored).collect()}
    for i, text in texts:
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[j:j + 8]) for j in range(len(words) - 7))
        covered = {j + k for j in range(len(words) - 7) if windows[tuple(words[j:j + 8])] > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        m = found[i].measures
        assert (m.n_words, m.word_chars, m.n_dup_lines, m.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert found[i].base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert rules.keep_good(empty, Workspace(spark)).columns == docs.columns


def test_perplexity_model_sums_to_one_and_rejects_noise(spark):
    plain = [(i, prose(i, 150), "en") for i in range(60)]
    noise = "".join(random.Random(1).choices("qxzjkvwpy#@~^ ", k=900))
    docs = spark.createDataFrame([*plain, (99, noise, "en")], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in rules.keep_good(docs, Workspace(spark)).collect()}
    assert 99 not in kept and len(kept) >= 58
    model = rules.fit_perplexity_model(docs.where("doc_id < 99"), Workspace(spark))
    context = int.from_bytes(b"rive\0")
    p = np.exp(rules.log_probabilities(model, np.uint64(context) + np.arange(1 << 8, dtype=np.uint64)))
    assert abs(p.sum() - 1) < 0.05 and p[ord("r")] > 0.5


def test_copies_of_one_text_do_not_reject_the_others(spark):
    # Made-up documents: a third of all rows, and most of the small language, are copies of one text.
    english = [(i, prose(i, 150), "en") for i in range(60)]
    french = [(100 + i, prose(100 + i, 150), "fr") for i in range(8)]
    copies = [(200 + i, prose(200, 150), "fr") for i in range(34)]
    docs = spark.createDataFrame([*english, *french, *copies], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in rules.keep_good(docs, Workspace(spark)).collect()}
    assert {i for i, _, lang in french + copies} <= kept


def test_ngrams_are_told_apart_by_all_their_bits(spark, docs):
    longest = rules.fit_perplexity_model(docs, Workspace(spark))[-1]
    river = int.from_bytes(b"river")
    assert longest.find(np.array([river, river + 8_388_593], np.uint64))[1].tolist() == [True, False]
    keys = np.sort(np.random.default_rng(1).integers(0, 1 << 60, 100_000, np.uint64))
    mixed = np.sort(rules.mix(keys))
    many = rules.Order(mixed, keys, keys).ready()
    at, known = many.find(np.concatenate((keys, keys + np.uint64(1))))
    assert known[:len(keys)].all() and not known[len(keys):].any() and (mixed[at[:len(keys)]] == rules.mix(keys)).all()


def test_a_model_in_tables_gives_the_same_perplexities(spark, monkeypatch, docs):
    def perplexities():
        rows = rules.save_measured(docs, Workspace(spark), "doc_id").collect()
        return {r.doc_id: r.measures.log_perplexity for r in rows}
    arrays = perplexities()
    monkeypatch.setattr(rules, "ARRAY_GRAMS", 0)
    assert perplexities() == pytest.approx(arrays, abs=0.02)


def test_secrets_are_found_and_redacted(spark, docs, empty):
    # Credentials are made up for this test.
    hexes, key = "0123456789abcdef" * 2, "wJalrXUtnFEMI7K7MDENGbPxRfiCYzEXb4mpLK9e"
    text = f'Token = "{hexes}" or password: abc and AKIA{"Q7" * 9} then {key}; get_user_account_by_name_2'
    model = secrets.fit_key_model(docs)
    spans = secrets.spans_of(text, model)
    assert [(kind, text[start:end]) for kind, start, end in spans] == [
        ("assign", f'Token = "{hexes}'), ("hex", hexes), ("access", "AKIA" + "Q7" * 9), ("random", key)]
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    redacted = [r[0] for r in rows.select(secrets.redact_secrets(model)).collect()]
    assert redacted == ['[secret]" or password: abc and [secret] then [secret]; get_user_account_by_name_2', None, ""]
    assert secrets.fit_key_model(empty).score("a" * 20) is not None


def test_a_long_log_is_scanned_in_one_pass(spark, docs):
    # Credentials are made up for this test. Ten megabytes; comparing all tokens with all secrets would take hours.
    line = "token=abcdef0123 request_id_of_the_user_session AKIA" + "Q7" * 9 + " done\n"
    spans = secrets.spans_of(line * 100_000, secrets.fit_key_model(docs))
    one = secrets.spans_of(line, secrets.fit_key_model(docs))
    assert len(spans) == 100_000 * len(one) and [kind for kind, _, _ in spans[:2]] == ["assign", "access"]


def test_benchmark_items_are_found_in_any_case(spark, docs, texts, empty):
    items = spark.createDataFrame([(1, texts[4][1].upper().replace("É", "é").replace("Ü", "ü")), (2, prose(777, 20)), (3, None),
                                   (4, ""), (5, prose(99, 30)), (None, "one two")], "item_id long, text string")
    found = docs.select("doc_id", F.explode(decontamination.find_leaks(items)).alias("leak")).collect()
    pairs = {(r.doc_id, r.leak.item_id) for r in found}
    assert {(4, 1), (20, 1), (21, 1), (22, 5), (23, 5)} <= pairs
    assert not {i for i, item in pairs if item == 2} and all(r.leak.similarity >= 0.8 for r in found)
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.count() == docs.count() - len({i for i, _ in pairs})
    portions = docs.select("doc_id", F.explode(decontamination.find_leaks(items, items_per_pass=1)).alias("leak"))
    assert {(r.doc_id, r.leak.item_id) for r in portions.collect()} == pairs
    assert decontamination.drop_contaminated(docs, items.where("false")).count() == docs.count()


def test_quality_model_separates_held_out_documents(spark, empty):
    # Poor documents are made up: symbols between the words.
    rows = [(i, prose(i, 50) if i % 3 else "%% ".join(prose(i, 50).split()), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q, None) for i, _, q in rows], "doc_id long, quality int, toxic int")
    model = quality.fit_quality_model(docs, labels)
    found = {r.doc_id: r for r in quality.score_quality(docs, model).collect()}
    held = [i for i, _, _ in rows if found[i].held_out]
    assert held == [i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(found[i].predicted == rows[i][2] for i in held) and 0 <= found[900].score <= 1
    assert quality.score_quality(docs, quality.fit_quality_model(docs, labels.where("false"))).count() == 301


def test_shards_fit_their_limit_even_for_one_key(spark, docs, empty):
    for key in ("doc_id", "component"):
        rows = sharding.assign_shards(docs, Workspace(spark), key=key, limit=3000).select(
            "*", sharding.text_bytes().alias("size")).collect()
        shards = defaultdict(list)
        for r in rows:
            shards[r.shard_id].append(r)
            assert len(r.shard_id) == r.shard_depth
        assert len(rows) == docs.count() and len(shards) > 5
        for held in shards.values():
            assert sum(r["size"] for r in held) == held[0].shard_bytes and len(held) == held[0].shard_rows
            assert held[0].shard_bytes <= 3000 or len(held) == 1
    assert sharding.assign_shards(empty, Workspace(spark)).count() == 0


def test_written_shards_hold_every_row_within_the_limit(spark, docs, empty, tmp_path):
    for limit, least in ((3000, 6), (1 << 30, 1)):
        path = tmp_path / str(limit)
        back = sharding.write_shards(sharding.assign_shards(docs, Workspace(spark), limit=limit), str(path))
        assert back.select(*docs.columns).exceptAll(docs).isEmpty() and back.count() == docs.count()
        folders = [f for f in path.iterdir() if f.is_dir()]
        assert len(folders) >= least
        for folder in folders:
            sizes = [len((r.text or "").encode()) for r in spark.read.parquet(str(folder)).collect()]
            assert sum(sizes) <= limit or len(sizes) == 1
    assert sharding.write_shards(sharding.assign_shards(empty, Workspace(spark)), str(tmp_path / "none")).count() == 0


def test_scripts_beyond_latin_have_a_model_of_their_own(spark):
    # Made-up Chinese and Korean phrases; the noise is of the same characters, in random order.
    phrases = {"zh": "今天 天气 很好 我们 去 公园 散步 看见 许多 朋友 一起 唱歌 然后 回家 吃饭".split(),
               "ko": "오늘은 날씨가 좋아서 공원에 갔다 친구들과 함께 노래를 부르고 집으로 돌아와 밥을 먹었다".split()}
    rows = []
    for at, (lang, words) in enumerate(phrases.items()):
        for i in range(40):
            rows.append((100 * at + i, " ".join(random.Random(i).choices(words, k=150)), lang))
        letters = sorted(set("".join(words))) + [" "]
        rows.append((100 * at + 99, " ".join("".join(random.Random(7).choices(letters, k=3)) for _ in range(400)), lang))
        # Characters 4,096 apart from the ordinary ones.
        rows.append((100 * at + 98, "".join(c if c == " " else chr(ord(c) + 4096) for c in rows[42 * at][1]), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in rules.keep_good(docs, Workspace(spark)).collect()}
    assert not kept & {98, 99, 198, 199} and len(kept) >= 76


def test_the_whole_pipeline(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    import os
    # The credential and the benchmark item are made up for this test.
    key, item = "wJalrXUtnFEMI7K7MDENGbPxRfiCYzEXb4mpLK9e", prose(900, 40)
    texts = {i: prose(i, 120) for i in range(40)}
    texts |= {50: texts[3], 51: texts[4] + " end", 52: "too short", 53: f"{texts[5][:300]} {item} {prose(901, 60)}",
              54: f"{prose(902, 700)} password = {key} {prose(903, 700)}", 55: None}
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = defaultdict(dict)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces[r.doc_id][r.start] = r.ids
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {i: tokenizer.decode([t for start in sorted(parts) for t in parts[start]][:-1]) for i, parts in pieces.items()}
    redacted = found.pop(54)
    assert found == {i: texts[i] for i in range(40)}
    assert key not in redacted and "[secret]" in redacted
