"""Build small test corpora. All texts are generated from random syllables."""

from itertools import combinations

# Column names that the operators use internally and that may also appear in an input.
CONFLICTING_COLUMN_NAMES = """id key keys node row source spans secrets score verdict size number leaks kept rank
    excerpt toxic start end length component similarity path host shard block""".split()


def words(rng, count, syllables="ba ce di fo gu ha ke li mo nu ré sö"):
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_text(rng, count, **options):
    return " ".join(words(rng, count, **options))


def apply_random_edits(rng, text, num_edits):
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(tokens)


def table(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame of up to three partitions, with extra columns to test name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    extra_cols = [
        f"'clash' as `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.selectExpr("*", *extra_cols)


def shingles(tokens, width):
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def find_connected_components(sets_by_key):
    """Map each key to the smallest key in its connected component.

    Compare all pairs by brute force, linking those with a Jaccard similarity of at least 0.8.
    """
    labels = {key: key for key in sets_by_key}
    for left, right in combinations(sets_by_key, 2):
        overlap = len(sets_by_key[left] & sets_by_key[right])
        if overlap and 5 * overlap >= 4 * (
            len(sets_by_key[left]) + len(sets_by_key[right]) - overlap
        ):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = {
                key: min_label if label == max_label else label
                for key, label in labels.items()
            }
    return labels


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
