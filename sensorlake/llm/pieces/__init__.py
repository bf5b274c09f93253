"""SentencePiece encoding (via a max-plus scan) and decoding. The entry point is :mod:`.encoding`."""
