"""Table loading, binary-file scans, PNG decoding and storage locations."""
