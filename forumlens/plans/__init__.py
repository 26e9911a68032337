"""Plans: the named queries of the library, each a lazy DataFrame over the forum's tables."""
