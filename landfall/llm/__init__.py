"""Operations for building training corpora: deduplication, filtering, mixing, sharding, encoding."""
