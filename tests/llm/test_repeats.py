import re
import unicodedata
from collections import Counter
from itertools import groupby

from cohortflow.llm import jobs
from cohortflow.llm.repeats import remove_duplicate_spans
from tests.llm.samples import Doc, edge_case_docs, prose, make_documents_df
from tests.support import to_pandas


def cleaned(spark, texts, *dedup_args):
    docs_df = make_documents_df(
        spark, [Doc(*id_and_text) for id_and_text in enumerate(texts)][::-1]
    )
    rows = remove_duplicate_spans(docs_df, *dedup_args).sort("doc_id").collect()
    return [(row.text, *map(tuple, row.removed)) for row in rows]


def test_keeps_first_occurrence_of_line_and_reports_original_offsets(spark):
    assert cleaned(
        spark, ["Café one\ntwo\ntwo", "😀 new\n CAFÉ\tONE \n\ntwo\nend", "End"]
    ) == [
        ("Café one\ntwo\n", (13, 16, 1)),
        ("😀 new\nend", (6, 23, 3)),
        ("", (0, 3, 1)),
    ]


def test_paragraphs_match_across_different_line_breaks(spark):
    assert cleaned(spark, ["a b\nc\n\nd", "a\nb c\n \ne\nd"], "paragraph") == [
        ("a b\nc\n\nd",),
        ("e\nd", (0, 8, 3)),
    ]


def test_clause_mode_removes_inline_passage_and_keeps_common_phrases(spark):
    passage = " ".join(f"{prose(seed, 9)}." for seed in range(6))
    texts = [
        f"Thank you. Start, {passage} End.",
        f"Thank you. Other words: {passage}\nNext line.",
    ]
    first, second = cleaned(spark, texts, "clause", 20)
    assert first == (texts[0],) and second == (
        "Thank you. Other words: \nNext line.",
        (24, 24 + len(passage), 54),
    )


def test_keeps_reordered_short_clauses(spark):
    words = [f"{word}," for word in prose(0, 60).split()]
    texts = [" ".join(words), " ".join(reversed(words))]
    assert cleaned(spark, texts, "clause", 20, 4) == [(text,) for text in texts]


def test_removes_exact_duplicate_made_of_short_clauses(spark):
    # Synthetic spam text.
    spam = " ".join(f"{word}!!" for word in prose(0, 60).upper().split())
    assert cleaned(spark, [spam, spam], "clause", 20, 4) == [
        (spam,),
        ("", (0, len(spam), 60)),
    ]


def test_removes_inline_run_of_short_clauses_at_length_threshold(spark):
    words = [f"{word}, " for word in prose(0, 60).split()]
    at_threshold = "".join(words[5:25])
    below_threshold = "".join(words[30:49])
    texts = ["".join(words), f"New: {at_threshold}end", f"Other: {below_threshold}stop"]
    assert cleaned(spark, texts, "clause", 20, 4) == [
        (texts[0],),
        ("New: end", (5, 5 + len(at_threshold), 20)),
        (texts[2],),
    ]


def test_counts_all_words_in_duplicate_lines(spark):
    lines = [", ".join(prose(seed, 7).split()) for seed in range(3)]
    texts = [
        "\n".join(lines),
        " \n".join(reversed(lines)),
        "\n".join(lines).replace(" ", "\t"),
    ]
    assert cleaned(spark, texts, "clause", 20, 4) == [
        (texts[0],),
        *(("", (0, len(text), 21)) for text in texts[1:]),
    ]


def test_removes_short_duplicate_line_and_keeps_adjacent_common_phrase(spark):
    texts = ["Menu\nThank you, Ann.", "Hello\nMENU\nThank you, Bob."]
    assert cleaned(spark, texts, "clause", 20, 4) == [
        (texts[0],),
        ("Hello\nThank you, Bob.", (6, 11, 1)),
    ]


def test_text_without_spaces_is_measured_in_characters(spark):
    passage = "今天的天气非常好，我们一起去公园散步，然后回家吃晚饭。"
    texts = [
        f"谢谢你们。{passage}",
        f"谢谢你们。{passage}",
        f"他说，{passage}再见",
        "谢谢你们。明天见",
    ]
    assert cleaned(spark, texts, "clause", 20, 4) == [
        (texts[0],),
        ("", (0, 32, 32)),
        ("他说，再见", (3, 30, 27)),
        (texts[3],),
    ]


def test_job_matches_sequential_deduplication_in_id_order(spark, data_dir, corpus):
    seen, expected = set(), []

    def check_and_mark_seen(kind, *parts):
        key = (
            kind,
            *(
                tuple(unicodedata.normalize("NFKC", part).casefold().split())
                for part in parts
            ),
        )
        already_seen = key in seen
        seen.add(key)
        return already_seen

    for text in corpus.text:
        clauses, duplicate_indices = [], set()
        for line in filter(str.split, text.split("\n")):
            start = len(clauses)
            clauses += filter(str.split, re.split(r"(?<=[.,;:!?]) ", line))
            if check_and_mark_seen("line", line):
                duplicate_indices.update(range(start, len(clauses)))
        word_counts = [len(clause.split()) for clause in clauses]
        for start in range(len(clauses)):
            stop = next(
                (
                    stop
                    for stop in range(start, len(clauses) + 1)
                    if sum(word_counts[start:stop]) >= 20
                ),
                None,
            )
            if stop and check_and_mark_seen("passage", *clauses[start:stop]):
                duplicate_indices.update(range(start, stop))
        duplicate_flags = [
            check_and_mark_seen("clause", clause) or i in duplicate_indices
            for i, clause in enumerate(clauses)
        ]
        expected.append([])
        for is_duplicate, run in groupby(
            range(len(clauses)), duplicate_flags.__getitem__
        ):
            run = list(run)
            if (
                not is_duplicate
                or sum(
                    word_counts[i]
                    for i in run
                    if word_counts[i] >= 4 or i in duplicate_indices
                )
                < 20
            ):
                expected[-1] += [
                    word
                    for i in run
                    if i not in duplicate_indices
                    for word in clauses[i].split()
                ]
    actual = to_pandas(jobs.remove_duplicate_passages(spark, data_dir)).sort_values(
        "doc_id"
    )
    assert actual.text.str.split().tolist() == expected
    assert actual.removed_words.tolist() == [
        len(text.split()) - len(retained_words)
        for text, retained_words in zip(corpus.text, expected)
    ]
    assert 0 < (actual.removed_words >= 40).mean() < 0.3

    def count_lines(texts):
        return Counter(
            " ".join(line.casefold().split())
            for text in texts
            for line in text.split("\n")
            if line.split()
        )

    counts_before = count_lines(corpus.text)
    counts_after = count_lines(actual.text)
    assert (
        max(counts_before.values()) > 100
        and max(counts_after[line] for line in counts_before) == 1
    )


def test_handles_edge_cases_regardless_of_partitioning(odd_docs, no_docs):
    expected = Counter(
        (doc.doc_id, "" if doc.doc_id == 5 else doc.text, "extra")
        for doc in edge_case_docs()
    )
    for docs_df in (
        odd_docs.coalesce(1),
        odd_docs.coalesce(1).repartition(len(edge_case_docs())),
    ):
        assert (
            Counter(
                (row.doc_id, row.text, row.document)
                for row in remove_duplicate_spans(docs_df).collect()
            )
            == expected
        )
    assert remove_duplicate_spans(no_docs).collect() == []
