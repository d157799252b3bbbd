"""DataFrame -> DataFrame building blocks: versions, listings, features,
sampling, similarity, predictions, archive curation, images and models."""
