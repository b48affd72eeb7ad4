"""End-to-end tests of article text queries on edge-case tables against pure-Python reference implementations."""

import math
import re
from collections import Counter, defaultdict, namedtuple

from clickrank.plans import keywords, site, text
from tests.comparing import assert_rows
from tests.odd_tables import read_table_rows
from tests.plain_log import ReadLog, group_by_key, leading
from tests.test_stories import compute_pairwise_cosines

# Part-of-speech tags for content words: nouns, adjectives, adverbs and verbs.
CONTENT_TAGS = "n nt nz a ad an d v vd vn vi vl".split()

Article = namedtuple("Article", "published key topic words")


def load_corpus_split(data_dir: str, split: str) -> dict[int, list[str]]:
    """Return the tokens from each article's first corpus row in the given split."""
    rows = sorted(read_table_rows(data_dir, "news_corpus"), reverse=True)
    return {
        news_id: re.findall(r"\S+", words or "", re.ASCII)
        for _, row_split, news_id, words, _ in rows
        if row_split == split
    }


def reference_keywords(
    articles: dict[int, list[str]],
) -> dict[int, list[tuple[str, float]]]:
    doc_freqs = Counter(word for words in articles.values() for word in set(words))
    keywords_by_article = {}
    idf = {
        word: math.log((len(articles) + 1) / (count + 1)) * (count > 1)
        for word, count in doc_freqs.items()
    }
    for news_id, words in articles.items():
        weights = {
            word: round(count * idf[word], 9) for word, count in Counter(words).items()
        }
        keywords_by_article[news_id] = [
            (word, weights[word]) for word in leading(weights, 20)
        ]
    return keywords_by_article


def segment_by_longest_match(
    text: str, lexicon: dict[str, str], word_lengths: list[int]
) -> set[str]:
    """Segment text left to right, trying `word_lengths` in order, and return the distinct tokens."""
    offset, tokens = 0, set()
    while offset < len(text):
        token = next(
            (
                text[offset : offset + length]
                for length in word_lengths
                if text[offset : offset + length] in lexicon
            ),
            text[offset],
        )
        tokens.add(token)
        offset += len(token)
    return tokens


def load_site_articles(data_dir: str) -> list[Article]:
    """Load site articles in publication order, segmented by forward maximum matching."""
    tags = {word: tag for word, _, tag in read_table_rows(data_dir, "lexicon")}
    vocabulary = {
        word for word, tag in tags.items() if len(word) > 1 and tag in CONTENT_TAGS
    }
    vocabulary -= {
        word.strip(" ") for (word,) in read_table_rows(data_dir, "stop_words")
    }
    word_lengths = sorted({len(word) for word in tags if word}, reverse=True)
    articles = []
    for news_id, _, published, body, topic, *_ in read_table_rows(
        data_dir, "site_news"
    ):
        articles.append(
            Article(
                published,
                news_id,
                topic,
                sorted(segment_by_longest_match(body, tags, word_lengths) & vocabulary),
            )
        )
    return sorted(articles)


def test_article_keywords(spark, odd_dir):
    expected = [
        (split, news_id, rank, *keyword)
        for split in ("train", "test")
        for news_id, article_keywords in reference_keywords(
            load_corpus_split(odd_dir, split)
        ).items()
        for rank, keyword in enumerate(article_keywords, 1)
    ]
    assert_rows(keywords.article_keywords(spark, odd_dir), expected)


def test_user_keywords(spark, odd_dir):
    keywords_by_article = reference_keywords(load_corpus_split(odd_dir, "train"))
    expected = []
    for user_id, reads in ReadLog(odd_dir).train_of.items():
        candidates = sorted(
            (-weight, word)
            for read in reads
            for word, weight in keywords_by_article.get(read.article, ())
        )
        expected += [
            (user_id, rank, word, -neg_weight)
            for rank, (neg_weight, word) in enumerate(candidates[:10], 1)
        ]
    assert_rows(keywords.user_keywords(spark, odd_dir), expected)


def test_keyword_recommend(spark, odd_dir):
    log, expected = ReadLog(odd_dir), []
    train_keywords, test_keywords = (
        reference_keywords(load_corpus_split(odd_dir, split))
        for split in ("train", "test")
    )
    for user_id, test_reads in group_by_key(log.test, lambda read: read.user).items():
        candidates = sorted(
            (-weight, word)
            for read in log.train_of[user_id]
            for word, weight in train_keywords.get(read.article, ())
        )
        user_keywords, read_ids = {word for _, word in candidates[:10]}, {
            read.article for read in test_reads
        }
        overlaps = +Counter(
            {
                news_id: len(user_keywords & dict(words).keys())
                for news_id, words in test_keywords.items()
            }
        )
        expected += [
            (user_id, rank, news_id, overlaps[news_id], news_id in read_ids)
            for rank, news_id in enumerate(leading(overlaps, 20), 1)
        ]
    assert expected
    assert_rows(keywords.keyword_recommend(spark, odd_dir), expected)


def test_plain_word_sets(spark, odd_dir):
    tags = {word: tag for word, _, tag in read_table_rows(odd_dir, "lexicon")}
    vocabulary = {
        word
        for word in tags
        if len(word) > 1 and not re.search("[一二三四五六七八九十A-Za-z0-9_]", word)
    }
    vocabulary -= {
        word.strip(" ") for (word,) in read_table_rows(odd_dir, "stop_words")
    }
    word_lengths = sorted({len(word) for word in tags if word}, reverse=True)
    expected = [
        (
            news_id,
            sorted(
                segment_by_longest_match(f"{title}_{body}", tags, word_lengths)
                & vocabulary
            ),
        )
        for news_id, title, _, body, *_ in read_table_rows(odd_dir, "site_news")
    ]
    assert_rows(text.plain_word_sets(spark, odd_dir), expected)


def test_vocabulary_drift(spark, odd_dir):
    stop_words = {word.lower() for (word,) in read_table_rows(odd_dir, "stop_words")}
    vocabularies = []
    split_doc_freqs = []
    for split in ("train", "test"):
        articles = load_corpus_split(odd_dir, split).values()
        articles = [
            [term for term in map(str.lower, words) if term not in stop_words]
            for words in articles
        ]
        doc_freqs = Counter(term for terms in articles for term in set(terms))
        term_freqs = Counter(
            term for terms in articles for term in terms if doc_freqs[term] >= 5
        )
        vocabularies.append(
            {term: index for index, term in enumerate(leading(term_freqs, 10_000))}
        )
        split_doc_freqs.append(doc_freqs)
    assert vocabularies[0].keys() != vocabularies[1].keys()
    terms = vocabularies[0] | vocabularies[1]
    expected = [
        (
            term,
            *(vocabulary.get(term) for vocabulary in vocabularies),
            *(freqs[term] for freqs in split_doc_freqs),
        )
        for term in terms
    ]
    assert_rows(text.vocabulary_drift(spark, odd_dir), expected)


def test_live_word_index(spark, odd_dir):
    articles = load_site_articles(odd_dir)
    topic_sizes = Counter(article.topic for article in articles)
    postings = [
        (article.key, word, article.topic)
        for article in articles
        for word in article.words
    ]
    topic_doc_freqs = Counter(row[1:] for row in postings)
    doc_freqs = Counter(row[1] for row in postings)
    expected = [
        (
            news_id,
            word,
            topic,
            topic_sizes[topic],
            topic_doc_freqs[word, topic],
            doc_freqs[word],
        )
        for news_id, word, topic in postings
    ]
    assert_rows(site.live_word_index(spark, odd_dir), expected)


def test_similar_articles(spark, odd_dir):
    articles = load_site_articles(odd_dir)
    scores = defaultdict(dict)
    for pair, cosine in compute_pairwise_cosines(
        [article.words for article in articles]
    ).items():
        left, right = (articles[index] for index in pair)
        if cosine > 0 and left.topic == right.topic:
            scores[left.key][right.key] = scores[right.key][left.key] = cosine
    ranked = (
        (news_id, *entry)
        for news_id, neighbor_scores in scores.items()
        for entry in enumerate(leading(neighbor_scores, 10), 1)
    )
    assert_rows(
        site.similar_articles(spark, odd_dir),
        [(*row, scores[row[0]][row[2]]) for row in ranked],
    )


def test_story_threads(spark, medium_dir):
    articles = load_site_articles(medium_dir)
    story_ids = {}
    expected = []
    cosines = compute_pairwise_cosines([article.words for article in articles])
    similar_pairs = {pair: cosine for pair, cosine in cosines.items() if cosine >= 0.3}
    for index, article in enumerate(articles):
        predecessor_scores = {
            left: cosine
            for (left, right), cosine in similar_pairs.items()
            if right == index
        }
        parent_id = (
            articles[leading(predecessor_scores, 1)[0]].key
            if predecessor_scores
            else None
        )
        story_ids[article.key] = story_ids.get(parent_id, article.key)
        neighbor_count = sum(index in pair for pair in similar_pairs)
        expected.append(
            (
                article.key,
                neighbor_count,
                parent_id,
                max(predecessor_scores.values(), default=None),
                story_ids[article.key],
            )
        )
    assert similar_pairs
    assert_rows(site.story_threads(spark, medium_dir), expected)
