"""Similarity join of documents on word n-grams, by partitioning the universe of n-grams.

Two sets that are similar enough differ in few elements.  When the universe is cut into
more segments than that, some segment holds the same elements of both (pigeonhole), or all
but one of them if fewer, larger segments are used; so documents that agree on a segment,
or on a segment less one element, are the only ones to compare.  The number and kind of
segments is chosen for each band of set sizes by what it costs.

The join runs in these steps, each over all documents:

1. Equal sets become one class; only classes are joined.
2. Half of the universe is counted.  A class that shares too few of these elements with
   others has no partner and leaves the join.  Among the rest the whole universe is
   counted in the same way.
3. Classes meet by segment.  Each is first compared with two members of the groups of a few
   of its segments, one of them the likeliest original, which joins most copies of one text; then
   with every member that it isn't connected to yet.  Each comparison counts the common elements exactly.
4. Connected classes get the smallest document id among them.

Within tasks, elements travel as packed arrays rather than one row each.  A hot segment is
no hot key, because its packed entries are as large as those of others and pairs are only
made between classes that are not connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadlens.llm.bitset import bit_set, maybe_held, slot_bits_for
from roadlens.llm.tables import keyed_rows, read_table
from roadlens.llm.words import Words, chunks, mix
from roadlens.session import shared_dir, ship_package

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(1 << 63)
_PACKED = "lane int, codes binary, keys binary, traits binary"
_COUNTED = "lane int, keys binary, counts binary"
#: Bytes of a set's key that travel with each of its elements to be counted.  Sets that agree in them share one count,
#: which is never too small for either, unless both hold the same element: too rare to matter with this many.
_COUNT_BYTES = 6
#: A bit of a set's parity tells whether the set has an odd number of elements in one of so many parts of the universe.
#: Two sets differ in at least as many elements as their parities differ in bits.
_PARTS = 2048
#: Codes of each set in the first comparison: the smallest ones, which similar sets have in common as often as others.
_FIRST_CODES = 16
#: What travels with a set's codes.  This parity is over 512 parts; ``least`` are the set's smallest codes of the same
#: size band, and ``above`` tells that this is the band above the set's own.
_TRAITS = np.dtype([("label", "<u8"), ("slack", "<i4"), ("size", "<i4"), ("parity", "<u8", 8), ("least", "<u8", 4), ("above", "?")])


def shingles(texts: list[str], words_each: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of the word n-grams of each text, text after text, and how many each has.

    A text with fewer words is one n-gram; a text without words has none.
    """
    words = Words(texts)
    hashes, count = words.hashes(), words.per_doc
    first = np.cumsum(count) - count
    left = np.repeat(first + count, count) - np.arange(len(hashes))
    padded = np.concatenate([hashes, np.zeros(words_each, np.uint64)])
    grams = np.zeros(len(hashes), np.uint64)
    for k in range(words_each):
        grams = grams * _GOLDEN + np.where(left > k, padded[k:k + len(hashes)], np.uint64(0))
    whole = (left >= words_each) | (np.arange(len(hashes)) == np.repeat(first, count))
    grams, owner = mix(grams[whole]), words.doc[whole]
    edges = np.searchsorted(owner, np.arange(len(texts) + 1))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        grams[a:b].sort()
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.bincount(owner[new], minlength=len(texts))


def _set_keys(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set, equal for equal sets; 0 for the empty set."""
    keys = np.zeros(len(sizes), np.uint64)
    held = np.flatnonzero(sizes)
    if len(held):
        keys[held] = mix(np.add.reduceat(mix(grams + _GOLDEN), (np.cumsum(sizes) - sizes)[held]) + sizes[held].astype(np.uint64))
    return keys


def _lower_half(batches: Iterator[pa.RecordBatch], words_each: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes of the n-grams in the lower half of the universe, and the key of the set that each is from; ``batches`` hold texts."""
    for batch in batches:
        # hashing takes many times the memory of its text, so the chunks are small
        for chunk in chunks(batch.column(0)):
            grams, sizes = shingles(chunk, words_each)
            lower = grams < _HALF
            yield mix(grams[lower]), np.repeat(_set_keys(grams, sizes), sizes)[lower]


def _all_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same for all n-grams; ``batches`` hold keys and sets."""
    for batch in batches:
        for start in range(0, len(batch), 500):
            keys, grams = batch.slice(start, 500).columns
            yield (mix(grams.flatten().to_numpy(zero_copy_only=False).view(np.uint64)),
                   np.repeat(keys.to_numpy(zero_copy_only=False).view(np.uint64), np.diff(grams.offsets.to_numpy())))


# ---- meeting by packed codes

def _by_lane(lanes: int, numbers: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each remainder of ``numbers``, with the packed entries of ``columns`` that belong to it."""
    lane = (numbers % np.uint64(lanes)).astype(np.int32)
    order = np.argsort(lane, kind="stable")
    cuts = np.flatnonzero(np.diff(lane[order], prepend=-1))
    pack = lambda x: pa.array([part.tobytes() for part in np.split(x[order], cuts[1:])] if len(x) else [b""] * len(cuts), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(lane[order][cuts]), *map(pack, columns.values())], ["lane", *columns])


def _pack(lanes: int, codes: np.ndarray, keys: np.ndarray, traits: np.ndarray = np.zeros(0, _TRAITS)) -> pa.RecordBatch:
    """Rows that bring equal codes to one lane: their upper half, with what belongs to the set each comes from."""
    return _by_lane(lanes, codes, codes=(codes >> np.uint64(32)).astype("<u4"), keys=keys, traits=traits)


def _pack_elements(lanes: int, codes: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """Rows as of ``_pack`` for ``_shared_elements``: with the low bytes of the keys only."""
    return _pack(lanes, codes, keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_COUNT_BYTES])


def _gathered(parts: Iterator[tuple[np.ndarray, np.ndarray]], size: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of equally long arrays, joined until they have ``size`` entries: packed rows should be neither many nor large."""
    held, count = [], 0
    for part in parts:
        held.append(part)
        count += len(part[0])
        if count >= size:
            yield tuple(map(np.concatenate, zip(*held)))
            held, count = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _entries(packed: pa.Array, width: int) -> np.ndarray:
    """The bytes of each entry in all rows of a packed column, where they lie in memory."""
    packed = packed.cast(pa.binary())
    _, ends, data = packed.buffers()
    ends = np.frombuffer(ends, np.int32)[packed.offset:packed.offset + len(packed) + 1]
    return np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]].reshape(-1, width)


def _whole_keys(packed: np.ndarray) -> np.ndarray:
    """Keys of which the low bytes were packed."""
    keys = np.zeros((len(packed), 8), np.uint8)
    keys[:, :packed.shape[1]] = packed
    return keys.view("<u8").ravel()


def _unpack(batches: Iterator[pa.RecordBatch], key_bytes: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes with their lanes, keys and traits (if packed) of all rows of a partition, by code, then key, without repetitions.

    Codes that only one key has are left out: nothing meets there.
    """
    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, _TRAITS))]
    for batch in batches:
        lane, codes, keys, traits = batch.columns
        lane = np.repeat(lane.to_numpy().astype(np.uint64), pc.binary_length(codes).to_numpy() // 4)
        parts.append((_entries(codes, 4).view("<u4").ravel() + (lane << np.uint64(32)), _whole_keys(_entries(keys, key_bytes)),
                      _entries(traits, _TRAITS.itemsize).view(_TRAITS).ravel()))
    codes, keys, traits = (np.concatenate(x) for x in zip(*parts))
    # a partition's traits are large, so the packed ones go before the others are put in order
    batch = lane = parts = None
    order = np.lexsort((keys, codes))
    codes, keys = codes[order], keys[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (keys[1:] != keys[:-1])
    order, codes, keys = order[new], codes[new], keys[new]
    again = codes[1:] == codes[:-1]
    met = np.append(again, False) | np.append(False, again) if len(codes) else new
    return codes[met], keys[met], traits[order[met]] if len(traits) else traits


def _shared_elements(elements: DataFrame) -> DataFrame:
    """``short_key`` (see ``_short_key``) and ``shared``: how many elements of each set are in other sets too.

    ``elements`` are rows of ``_pack_elements``.
    """
    # every task writes a row for each lane, so no more lanes than partitions
    lanes = _partitions(elements.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.unique(_unpack(batches, _COUNT_BYTES)[1], return_counts=True)
        yield _by_lane(lanes, keys, keys=keys, counts=counts.astype(np.int32))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int32))]
        for batch in batches:
            parts += [(np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.int32))
                      for keys, counts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        keys, counts = (np.concatenate(x) for x in zip(*parts))
        keys, at = np.unique(keys, return_inverse=True)
        shared = np.bincount(at, counts, minlength=len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(shared)], ["short_key", "shared"])

    return (elements.repartition("lane").mapInArrow(count, _COUNTED)
            .repartition("lane").mapInArrow(add_up, "short_key long, shared long"))


def _short_key() -> Column:
    return F.col("key").bitwiseAND(F.lit((1 << 8 * _COUNT_BYTES) - 1))


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _lanes(spark: SparkSession) -> int:
    return 4 * _partitions(spark)


# ---- which codes a set has

@cache
def _allocation(band: int, difference: float) -> tuple[int, bool]:
    """Number of segments for sets up to the top of ``band``, and whether one element may be missing.

    Of all numbers that leave enough segments with elements to outnumber the differences
    (by seven standard deviations), the cheapest one: it has few codes, from segments large
    enough to be rare.  No segments (0) means that every element is its own code, which is
    what very small sets need.
    """
    top = _band_top(band, difference)
    best, least = (0, False), np.inf
    for segments in np.unique(np.geomspace(1, max(2, top), 200).astype(int)).tolist():
        for spare in (False, True):
            for size in (top * (1 - difference), top):
                load = size / segments
                none, one = np.exp(-load), load * np.exp(-load)
                mean = 1 - none + spare * (1 - none - one)
                square = one + (1 - none - one) * (4 if spare else 1)
                margin = segments * mean - 7 * np.sqrt(segments * max(0.0, square - mean * mean))
                if margin < 2 * size * difference / (2 - difference) + 1:
                    break
            else:
                cost = (segments + spare * top) * (1 + segments / top)
                if cost < least:
                    best, least = (segments, spare), cost
    return best


def _band_top(band: int | np.ndarray, difference: float) -> float | np.ndarray:
    return (1 - difference) ** -(band + 1.0)


def segment_codes(grams: np.ndarray, sizes: np.ndarray, difference: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes by which sets meet, the position of each code's set, and whether it is of the band above the set's own.

    A pair meets under the segments of the larger set's band, so each set has codes for its
    own band and the next one.  They come by band, set and code.

    An element that only one of two sets has spoils one segment.  So if similar sets differ in
    at most d elements, at most d codes of either set are not in the other, and the smallest
    common code is among the d + 1 smallest of both; larger ones are left out.
    """
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    own_band = np.floor(np.log(np.maximum(sizes, 1)) / -np.log(1 - difference) + 1e-9).astype(int)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for step in (0, 1):
        bands = own_band + step
        choice = [_allocation(band, difference) for band in range(int(bands.max(initial=0)) + 1)]
        segments = np.array([c[0] for c in choice], np.uint64)[bands]
        spare = np.array([c[1] for c in choice], bool)[bands]
        scheme = mix(bands.astype(np.uint64) + np.uint64(1))[owner]
        inner = mix(grams + scheme)
        single = segments[owner] == 0
        found_codes, found_owner = [inner[single]], [owner[single]]
        many = ~single
        if many.any():
            own, value, salt = owner[many], inner[many], scheme[many]
            segment = (value >> np.uint64(20)) % segments[own]
            order = np.argsort((own.astype(np.uint64) << np.uint64(24)) + segment, kind="stable")
            own, value, segment, salt = own[order], value[order], segment[order], salt[order]
            starts = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (segment[1:] != segment[:-1])]))
            length = np.diff(np.append(starts, len(own)))
            total = np.add.reduceat(value, starts)
            place = salt ^ mix(segment + _GOLDEN)
            found_codes.append(mix(total + place[starts]))
            found_owner.append(own[starts])
            less_one = spare[own] & (np.repeat(length, length) > 1)
            found_codes.append(mix(np.repeat(total, length) - value + place)[less_one])
            found_owner.append(own[less_one])
        codes, own = np.concatenate(found_codes), np.concatenate(found_owner)
        order = np.lexsort((codes, own))
        codes, own = codes[order], own[order]
        largest_partner = np.minimum(sizes / (1 - difference), _band_top(bands, difference))
        apart = np.floor((sizes + largest_partner) * difference / (2 - difference) + 1e-6)
        needed = np.where(spare, np.inf, apart + 1)[own] > _rank(own)
        found.append((codes[needed], own[needed], np.full(int(needed.sum()), step == 1)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _rank(groups: np.ndarray) -> np.ndarray:
    """Position of each entry of sorted ``groups`` within its group."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _least_codes(codes: np.ndarray, owner: np.ndarray, above: np.ndarray) -> np.ndarray:
    """For each code as ``segment_codes`` returns them, the smallest ones of its set and band; the largest number where there are fewer."""
    many = _TRAITS["least"].shape[0]
    rank = np.concatenate([_rank(owner[~above]), _rank(owner[above])])
    group = np.cumsum(rank == 0) - 1
    least = np.full((int((rank == 0).sum()), many), np.iinfo(np.uint64).max, np.uint64)
    early = rank < many
    least[group[early], rank[early]] = codes[early]
    return least[group]


# ---- pairs to compare

def _with_parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets (``grams`` last) with their parities as a further column."""
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            grams = part.columns[-1]
            owner = np.repeat(np.arange(len(part)), np.diff(grams.offsets.to_numpy()))
            place = grams.flatten().to_numpy(zero_copy_only=False).view(np.uint64) % np.uint64(_PARTS)
            odd = np.bincount(owner * _PARTS + place.astype(np.int64), minlength=_PARTS * len(part)) & 1
            words = np.packbits(odd.astype(np.uint8)).view(np.int64)
            offsets = pa.array(np.arange(len(part) + 1, dtype=np.int32) * (_PARTS // 64))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(offsets, pa.array(words))],
                                             [*part.schema.names, "parity"])


def _may_link(a: np.ndarray, b: np.ndarray, difference: float) -> np.ndarray:
    """False where the traits ``a`` and ``b`` show that the sets differ in too many elements."""
    apart = np.bitwise_count(a["parity"] ^ b["parity"]).sum(axis=-1)
    return (a["slack"] + b["slack"] <= 0) & (apart <= (a["size"] + b["size"]) * (difference / (2 - difference)) + 1e-6)


def _meet_before(a: np.ndarray, b: np.ndarray, code: np.uint64) -> np.ndarray:
    """True where the set of ``a`` is known to meet those of ``b`` elsewhere: in their own band, or under a smaller code than ``code``."""
    smaller = a["least"][a["least"] >> np.uint64(32) < code & np.uint64(0xFFFFFFFF)]
    return (a["above"] & b["above"]) | (b["least"][:, :, None] == smaller).any(axis=(1, 2))


def _group_pairs(codes: np.ndarray, keys: np.ndarray, traits: np.ndarray, difference: float, every: bool) -> Iterator[np.ndarray]:
    """Pairs of keys with one code: all with different labels, or each key with the least label and with one other.

    Pairs whose traits tell that they differ in too many elements are left out.  Of all
    pairs, so are those that meet under another code too, where the traits show it.
    """
    labels, slacks = traits["label"], traits["slack"]
    starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.zeros(0, int)
    length = np.diff(np.append(starts, len(codes)))
    lightest = np.minimum.reduceat(slacks, starts) if len(starts) else starts
    useful = (length > 1) & (lightest <= 0)
    if every and len(starts):
        useful &= np.maximum.reduceat(labels, starts) != np.minimum.reduceat(labels, starts)
    starts, length = starts[useful], length[useful]
    if every:
        for start, size in zip(starts.tolist(), length.tolist()):
            at = start + np.argsort(slacks[start:start + size], kind="stable")
            slack, own = slacks[at], traits[at]
            # the partners of each key are those up to the slack that it leaves
            ends = np.searchsorted(slack, -slack, side="right")
            for i in range(int(np.searchsorted(slack, 0, side="right"))):
                others = own[i + 1:ends[i]]
                close = np.flatnonzero((others["label"] != own[i]["label"]) & _may_link(own[i], others, difference))
                partners = at[i + 1:ends[i]][close[~_meet_before(own[i], others[close], codes[start])]]
                if len(partners):
                    yield np.stack([np.full(len(partners), keys[at[i]]), keys[partners]], axis=1)
    elif len(starts):
        group, firsts = np.repeat(np.arange(len(starts)), length), np.cumsum(length) - length
        at = np.repeat(starts - firsts, length) + np.arange(length.sum())
        for rank in (labels, mix(keys)):
            hub = at[np.lexsort((rank[at], group))[firsts]][group]
            close = (hub != at) & _may_link(traits[hub], traits[at], difference)
            yield np.stack([keys[hub], keys[at]], axis=1)[close]


def _candidate_pairs(sets: DataFrame, difference: float, every: bool) -> DataFrame:
    """Distinct pairs ``a < b`` of set keys from ``sets`` (``key``, ``label``, ``slack``, ``grams``, ``parity``)."""
    lanes = _lanes(sets.sparkSession)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                sizes = np.diff(part.column(3).offsets.to_numpy()).astype(np.int64)
                grams = part.column(3).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                codes, owner, above = segment_codes(grams, sizes, difference)
                if not every:
                    order = np.lexsort((codes, owner))
                    few = order[_rank(owner[order]) < _FIRST_CODES]
                    codes, owner = codes[few], owner[few]
                key, label, slack = (part.column(i).to_numpy(zero_copy_only=False) for i in range(3))
                traits = np.zeros(len(part), _TRAITS)
                traits["label"], traits["slack"], traits["size"] = label.view(np.uint64), slack, sizes
                if every:
                    parity = part.column(4).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                    traits["parity"] = np.bitwise_xor.reduce(parity.reshape(len(part), -1, traits["parity"].shape[1]), axis=1)
                traits = traits[owner]
                if every:
                    traits["least"], traits["above"] = _least_codes(codes, owner, above), above
                yield _pack(lanes, codes, key.view(np.uint64)[owner], traits)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for pairs in _group_pairs(*_unpack(batches), difference, every):
            held.append(np.sort(pairs.view(np.int64), axis=1))
            size += len(pairs)
            if size > 1 << 20:
                yield _pair_batch(held)
                held, size = [], 0
        if held:
            yield _pair_batch(held)

    return (sets.select("key", "label", "slack", "grams", "parity").mapInArrow(emit, _PACKED)
            .repartition("lane").mapInArrow(meet, "a long, b long").distinct())


def _pair_batch(held: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.unique(np.concatenate(held), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose common elements are ``percent`` of all their elements or more.

    Sizes and parities, which are short, rule out most others before the elements are
    fetched.  Most sets without a pair stay where they are.
    """
    pairs = pairs.checkpoint()
    ends, bits = pairs.select(F.explode(F.array("a", "b")).alias("key")), slot_bits_for(2 * pairs.count())
    paired = sets.withColumn("held", bit_set(ends, "key", bits).scalar()).where(maybe_held(F.col("held"), F.col("key"), bits)).drop("held")

    def fetch(pairs: DataFrame, **columns: Column) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(paired.select(F.col("key").alias(side), *[c.alias(f"{name}_{side}") for name, c in columns.items()]), side)
        return pairs

    total = F.col("n_a") + F.col("n_b")
    apart = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    near = fetch(pairs, n=F.size("grams"), parity=F.col("parity")).where(
        (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & ((100 + percent) * apart <= (100 - percent) * total))
    both = F.size(F.array_intersect("grams_a", "grams_b"))
    return (fetch(near.select("a", "b", total.alias("total")), grams=F.col("grams"))
            .where(100 * both >= percent * (F.col("total") - both)).select("a", "b"))


def connected_labels(edges: DataFrame) -> DataFrame:
    """``key`` and ``label`` of every end of ``edges`` (``a``, ``b``): equal labels for connected keys, the smallest of them.

    Every round takes the smallest label among the neighbours, then the label of that
    label, so long chains shrink fast.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("key")).agg(F.min("b").alias("near")).select(
        "key", F.least("key", "near").alias("label")).checkpoint()
    while True:
        near = (both.join(labels.select(F.col("key").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("key")).agg(F.min("label").alias("near")))
        lower = labels.join(near, "key").select("key", "label", F.least("label", "near").alias("lower"))
        jump = labels.select(F.col("key").alias("lower"), F.col("label").alias("lowest"))
        following = lower.join(jump, "lower", "left").select(
            "key", F.coalesce("lowest", "lower").alias("label"), (F.coalesce("lowest", "lower") != F.col("label")).alias("changed")).checkpoint()
        labels = following.select("key", "label")
        if following.where("changed").isEmpty():
            return labels


# ---- the join

def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words_each: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Two documents are linked when their sets of word n-grams (ASCII letters in lower case)
    have ``percent`` of their elements in common or more.  ``component_id`` is the smallest
    id reachable over links, the document's own included.  Null and empty texts have no
    n-grams and no links.  Repeated rows are linked with each other, and different texts
    under one id are looked at by themselves; a row without an id
    is linked with equal texts only and is never the smallest.  An empty table gives an empty result; further
    columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    ship_package(spark)
    difference = 1 - percent / 100
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    lanes = _lanes(spark)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for chunk in chunks(batch.column(1)):
                grams, sizes = shingles(chunk, words_each)
                counted = np.bincount(np.repeat(np.arange(len(chunk)), sizes)[grams < _HALF], minlength=len(chunk))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(chunk)), pa.array(sizes.astype(np.int64)), pa.array(counted.astype(np.int64)),
                     pa.array(_set_keys(grams, sizes).view(np.int64))], ["doc_id", "n_shingles", "counted", "key"])
                at += len(chunk)

    def emit_half(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pack_elements(lanes, codes, keys) for codes, keys in _gathered(_lower_half(batches, words_each)))

    def emit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pack_elements(lanes, codes, keys) for codes, keys in _gathered(_all_elements(batches)))

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for chunk in chunks(batch.column(1)):
                grams, sizes = shingles(chunk, words_each)
                offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                sets = pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(chunk)), pa.ListArray.from_arrays(
                    offsets, pa.array(grams.view(np.int64)))], ["key", "grams"])
                # another text may have the same id
                yield sets.filter(pa.array(_set_keys(grams, sizes).view(np.int64) == sets.column(0).to_numpy()))
                at += len(chunk)

    described = texts.mapInArrow(describe, "doc_id long, n_shingles long, counted long, key long").checkpoint()
    shared = _shared_elements(texts.select("text").mapInArrow(emit_half, _PACKED))
    classes = described.where("n_shingles > 0").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("counted").alias("counted"))
    # of a set with a partner, at most the share ``difference`` is missing in the partner
    partnered = (classes.join(shared, _short_key() == F.col("short_key"), "left")
                 .where(F.col("counted") - F.coalesce("shared", F.lit(0)) <= F.floor(F.col("n") * difference + 1e-9))
                 .select("doc_id", "key", F.xxhash64("doc_id").alias("mixed")).checkpoint())
    likely = texts.withColumn("held", bit_set(partnered, "mixed").scalar()).where(
        maybe_held(F.col("held"), F.xxhash64("doc_id"))).select("doc_id", "text")
    remaining = (likely.join(partnered.select("doc_id", "key"), "doc_id").select("key", "text")
                 .mapInArrow(to_sets, "key long, grams array<long>").dropDuplicates(["key"]).checkpoint())
    # the same count again, over the whole universe and only among the sets that may have partners
    shared = _shared_elements(remaining.mapInArrow(emit_all, _PACKED))
    size, own = F.size("grams"), F.size("grams") - F.coalesce("shared", F.lit(0))
    sets = (remaining.join(shared, _short_key() == F.col("short_key"), "left").where(own <= F.floor(size * difference + 1e-9))
            # low for texts that others were made from: all that they hold is found elsewhere
            .select("key", (own * (1 << 20) / size).cast("long").alias("own_share"),
                    # two sets differ in what only one of them has, and by this share of their sizes at most
                    F.floor(64 * (own - size * difference / (2 - difference))).cast("int").alias("slack"), "grams")
            .mapInArrow(_with_parities, "key long, own_share long, slack int, grams array<long>, parity array<long>").checkpoint())

    ranked = sets.withColumn("label", F.col("own_share"))
    first = _linked(_candidate_pairs(ranked, difference, every=False), sets, percent).checkpoint()
    labels = connected_labels(first)
    labelled = sets.join(labels, "key", "left").select("key", F.coalesce("label", "key").alias("label"), "slack", "grams", "parity")
    second = _linked(_candidate_pairs(labelled, difference, every=True), sets, percent)
    labels = connected_labels(first.union(second))

    members = described.join(labels, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("label", "key")).alias("label"))
    smallest = members.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return members.join(smallest, "label", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", key_col: str | None = None) -> DataFrame:
    """``docs`` with exactly one row of each group of linked documents: one with the smallest id, or any if none has an id.

    ``key_col`` names a stored column of longs that tells all rows apart; without it the
    rows are stored with one first, since ids may be missing or repeated.
    """
    if key_col is None:
        keyed, key = keyed_rows(docs)
        return drop_similar(keyed, id_col, text_col, key).select(docs.columns)
    ids = docs.select(F.col(key_col).alias("doc_id"), F.col(id_col).alias("id"))
    kept = (similar_documents(docs, key_col, text_col).join(ids, "doc_id").groupBy("component_id")
            .agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "doc_id")).alias("kept_row")))
    return docs.join(kept.select(F.col("kept_row.doc_id").alias(key_col)), key_col, "left_semi").select(docs.columns)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar ``documents``: five-word shingles, 75 % in common."""
    return similar_documents(read_table(spark, folder, "documents"))
