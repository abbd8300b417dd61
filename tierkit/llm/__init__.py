"""Operations on training text: filtering, deduplication, decontamination, mixing, sharding and encoding."""
