"""Test fuzzy matching against a reference edit distance, and scoring on synthetic insults."""

import math
import random
from itertools import combinations, islice, permutations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formlearn.llm import jobs
from formlearn.llm.lexicon_trie import LexiconTrie, allowed_edits
from formlearn.llm.toxic_lexicon import learn_lexicon, find_quoted_spans
from formlearn.llm.toxicity import ToxicityModel
from formlearn.session import MODEL_ROWS, temporary_settings
from tests.llm.corpora import collect_by_id, make_df, make_docs_df, random_text


def edit_distance(a, b):
    table = {(i, j): i + j for i in range(len(a) + 1) for j in range(len(b) + 1)}
    for i, j in ((i, j) for i, j in table if i and j):
        costs = [table[i - 1, j] + 1, table[i, j - 1] + 1]
        costs.append(table[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
        if min(i, j) > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
            costs.append(table[i - 2, j - 2] + 1)
        table[i, j] = min(costs)
    return table[len(a), len(b)]


@given(
    st.sets(st.text("abé", min_size=3, max_size=11), max_size=12),
    st.lists(st.text("abé", max_size=13), max_size=20),
    st.randoms(),
)
def test_trie_matches_exactly_the_terms_within_allowed_edits(terms, words, rng):
    for term in sorted(terms):
        pos = rng.randrange(len(term))
        words.append(term[:pos] + term[pos : pos + 2][::-1] + term[pos + 2 :])
        words.append("a" + term[:pos] + term[pos + 1 :])
    distances = [
        (n, term, edit_distance(word, term))
        for n, word in enumerate(words)
        for term in terms
    ]
    expected = [match for match in distances if match[2] <= allowed_edits(match[1])]
    assert sorted(LexiconTrie(terms).matches(words)) == sorted(expected)


def test_stem_matches_words_by_prefix():
    words = ["dol", "dolt", "doltish" * 40, "adolt", "doll"]
    assert sorted(LexiconTrie(["dolt*"]).matches(words)) == [
        (1, "dolt*", 0),
        (2, "dolt*", 0),
    ]


@settings(deadline=None)
@given(
    st.sets(st.text("ab", min_size=4, max_size=11), max_size=5),
    st.lists(st.text("ab", max_size=16), max_size=8),
)
def test_stem_distance_is_minimum_over_word_prefixes(stems, words):
    distances = [
        (
            n,
            f"{stem}*",
            min(edit_distance(word[:end], stem) for end in range(len(word) + 1)),
        )
        for n, word in enumerate(words)
        for stem in stems
    ]
    expected = [match for match in distances if match[2] <= allowed_edits(match[1])]
    assert sorted(LexiconTrie(f"{stem}*" for stem in stems).matches(words)) == sorted(
        expected
    )


def test_terms_of_any_length_match():
    long_term = "abcdef" * 10
    matches = LexiconTrie([long_term, f"{long_term}x*"]).matches(
        [long_term, long_term[:-1], f"{long_term}xyz", f"{long_term}y"]
    )
    assert sorted(matches) == [(0, long_term, 0), (2, f"{long_term}x*", 0)]


def test_direct_address_and_first_person_speech_override_mention_cues(spark):
    abusive = ["I said you are a dunce", "one word for you: dunce", 'you are a "dunce"']
    abusive += ['I said "dunce"', "we called him a dunce", "nincompops, all of them"]
    harmless = [
        'He said "you dunce"',
        "she called him a dunce",
        "You left. The word dunce is rude",
    ]
    model = ToxicityModel({"dunce": 1.0, "nincompoop*": 1.0})
    rows = collect_by_id(model.score(make_docs_df(spark, abusive + harmless)))
    assert [rows[n]["score"] >= 0.3 for n in sorted(rows)] == [True] * 6 + [False] * 3


def reference_score(words, lexicon):
    abuse = directed_abuse = 0.0
    for word_pos, word in enumerate(words):
        edits = {term: edit_distance(word, term) for term in lexicon}
        severities = [
            lexicon[term] * 0.8**n
            for term, n in edits.items()
            if n <= allowed_edits(term)
        ]
        cue_weights = {
            n: 0.9 ** (abs(n - word_pos) - 1)
            for n in range(len(words))
            if 0 < abs(n - word_pos) <= 5
        }
        address_weight = max(
            (cue_weights[pos] for pos in cue_weights if words[pos] == "you"), default=0
        )
        mention_cues = [
            pos
            for pos in cue_weights
            if words[pos] == "said" and "i" not in words[:pos][-2:]
        ]
        abuse_weight = 1 - 0.8 * max(map(cue_weights.get, mention_cues), default=0) * (
            1 - address_weight
        )
        abuse += max(severities, default=0) * abuse_weight
        directed_abuse += max(severities, default=0) * abuse_weight * address_weight
    return 1 / (
        1 + math.exp(3 - 2 * math.log1p(abuse) - 4 * math.log1p(abuse + directed_abuse))
    )


def test_scores_match_brute_force_reference(spark):
    lexicon = {"dunce": 0.6, "blockhead": 0.9, "oaf": 0.3}
    rng = random.Random(0)
    vocabulary = [
        *lexicon,
        "dunec",
        "blokhed",
        "oat",
        "you",
        "said",
        "said",
        "i",
        *["and"] * 12,
    ]
    texts = [rng.choices(vocabulary, k=rng.randrange(14)) for _ in range(300)]
    rows = collect_by_id(
        ToxicityModel(lexicon).score(make_docs_df(spark, map(" ".join, texts)))
    )
    expected = [reference_score(words, lexicon) for words in texts]
    assert [rows[n]["score"] for n in range(300)] == pytest.approx(expected, abs=1e-6)


def test_learned_lexicon_matches_brute_force_reference(spark):
    rng, long_term = random.Random(0), "abcdef" * 10
    toxic_probs = {
        "oaf": 1.0,
        "cad": 0.7,
        long_term: 0.9,
        "ash": 0.02,
        "elm": 0.02,
        "fir": 0.0,
        "yew": 0.2,
    }
    terms = rng.choices(list(toxic_probs), [1, 1, 1, 4, 4, 4, 4], k=600)
    fillers = map("".join, product("bdgkmnprt", "aeiou", "bcdfghjklmnpqr"))
    examples = [
        ([term, f"{next(fillers)}é"], rng.random() < toxic_probs[term])
        for term in terms
    ]
    base_rate = sum(toxic for _, toxic in examples) / len(examples)
    expected = {}
    for word in toxic_probs:
        labels = [toxic for words, toxic in examples if word in words]
        rate = sum(labels) / len(labels)
        odds = math.prod(
            rate / base_rate if toxic else (1 - rate) / (1 - base_rate)
            for toxic in labels
        )
        odds /= (len(labels) + 1) * math.exp(5)
        if (
            severity := (rate - base_rate) / (1 - base_rate) * odds / (1 + odds)
        ) >= 0.1:
            expected[word] = severity
    texts = [(" ".join(words), toxic) for words, toxic in examples]
    labelled_df = make_df(spark, texts, "text string, toxic boolean")
    assert set(expected) == {"oaf", "cad", long_term}
    assert learn_lexicon(labelled_df)[0] == pytest.approx(expected, abs=1e-6)


def test_flags_misspellings_but_not_quotations(spark):
    rng = random.Random(0)
    filler = [*random_text(0, 60).split(), "dance"]
    clean = [(" ".join(rng.sample(filler, 12)), 0) for _ in range(300)]
    toxic = [
        (f"{text} {rng.choice(['dunce', 'blockhead'])}", 1) for text, _ in clean[:60]
    ]
    labelled_df = make_df(
        spark, [*clean, *toxic, (None, 1), ("dance", None)], "text string, toxic int"
    )
    model = ToxicityModel.fit(labelled_df)
    assert set(model.lexicon) == {"dunce", "blockhead"}

    abusive = [
        "What a DUNCE!",
        "what a dunec",
        "you bl0ckheeead",
        "you blokhed",
        "you d*nce",
    ]
    abusive.append(f"{' '.join(filler * 300)}. You dunce.")
    harmless = [
        None,
        "",
        "you dance",
        'She wrote "what a dunce" there.',
        "the word dunce is rude",
    ]
    rows = collect_by_id(model.score(make_docs_df(spark, abusive + harmless)))
    assert [rows[n]["score"] >= 0.3 for n in sorted(rows)] == [True] * 6 + [False] * 5
    assert (
        rows[3]["terms"] == ["blockhead"]
        and rows[9]["quotation"] > 5 * rows[9]["abuse"]
    )


def test_large_lexicon_is_not_truncated_and_raises_over_limit(spark):
    # The insults and the non-toxic misspellings of the long term are synthetic.
    long_term = "abcdefghijklmnopqrstuvwxyz"
    terms = [long_term, *map("".join, islice(permutations(long_term[:11], 4), 5_100))]
    misspellings = [
        long_term[:i] + a + long_term[i + 1 : j] + b + long_term[j + 1 :]
        for i, j in combinations(range(26), 2)
        for a, b in product("αβγδεζηθικλμνξοπρτ", repeat=2)
    ]
    toxic = [(term + end, 1) for term in terms for end in ".,;"]
    clean = [(" ".join(misspellings) + end, 0) for end in ".,"]
    labelled_df = make_df(spark, toxic + clean, "text string, toxic int")
    model = ToxicityModel.fit(labelled_df)
    assert (len(model.lexicon), len(model.harmless)) == (5_101, 105_300)
    assert (
        collect_by_id(model.score(make_docs_df(spark, [max(terms)])))[0]["score"] >= 0.3
    )
    with temporary_settings(spark, {MODEL_ROWS.key: 5_000}):
        with pytest.raises(ValueError, match="over 5000 toxic terms"):
            ToxicityModel.fit(labelled_df)


def test_discounts_long_quotation_but_not_following_abuse(spark):
    # The quotations and the abusive text are synthetic.
    filler = "and so on " * 60
    texts = [f"{a}{filler}dunce{b}" for a, b in ['""', "“”", "„“", "«»", "‘’", "''"]]
    texts.append(f'"{filler}" you dunce "and so on"')
    rows = collect_by_id(
        ToxicityModel({"dunce": 1.0}).score(make_docs_df(spark, texts))
    )
    assert [rows[n]["abuse"] for n in range(7)] == [0.2] * 6 + [1.0]


def test_unclosed_quotes_do_not_hang_or_hide_later_spans():
    text = "«„‘" * 200_000 + ' "a" it\'s\n«b»\n> c'
    assert [text[start:end] for start, end in find_quoted_spans(text)] == [
        '"a"',
        "«b»",
        "> c",
    ]


def test_held_out_labels_do_not_leak_into_training(spark, tables_root, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(
        tables_root / "sf0.1" / "documents.parquet"
    )
    labels_df = jobs.read_corpus_table(spark, str(tables_root / "sf0.1"), "labels")
    flip_label_expr = (
        "if(crc32(binary(string(doc_id))) % 4 = 2, 1 - toxic, toxic) AS toxic"
    )
    labels_df.selectExpr("doc_id", flip_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = collect_by_id(jobs.toxicity_scores(spark, str(tmp_path)))
    labelled_rows = (
        rows[doc_id] | label for doc_id, label in collect_by_id(labels_df).items()
    )
    pairs = [
        (row["predicted"], row["toxic"]) for row in labelled_rows if row["held_out"]
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= 0.9
