"""Passages that several documents share."""

from spindle.llm.repeated_spans import CUT_WORDS, SPAN_WORDS, remove_repeated_spans


def test_shared_passages_are_found_wherever_sentences_end(documents, sentence):
    # Made-up passages of two sentences or of none, inside longer sentences of each document.
    texts, size = {}, SPAN_WORDS + 4 * CUT_WORDS - 2
    for i in range(200):
        words = sentence(size)[:-1].split()
        if i % 2:
            words[size // 3] += "."
        for copy in range(2):
            before, after = (sentence(5 + 9 * copy)[:-1] for _ in range(2))
            texts[1000 * copy + i] = f"{before} {' '.join(words)} {after}"
    removed = {r.doc_id: r.removed_words for r in remove_repeated_spans(documents(texts)).collect()}
    assert all(removed[i] == 0 for i in range(200))
    assert all(SPAN_WORDS <= removed[1000 + i] <= size for i in range(200))
