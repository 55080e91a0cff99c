"""SentencePiece encoding and decoding using vectorised byte-pair encoding (BPE) merges."""
