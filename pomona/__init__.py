"""pomona: Spark-native operators for labelled image and embedding datasets.

The library turns a listing of labelled photo files into validated images,
hand-crafted or encoder features, PCA reductions, classifier predictions,
metrics and reports, and prunes photo archives by perceptual hash. Every job
is a Spark plan: DataFrame operators for the relational work, MLlib for the
estimators, and NumPy kernels inside Arrow batches for pixel arithmetic.

Modules:

* ``pomona.sources``    table loading, file listings, PNG decoding, storage URIs
* ``pomona.functions``  column expressions and NumPy pixel kernels
* ``pomona.operators``  DataFrame -> DataFrame building blocks
* ``pomona.plans``      complete jobs that read the tables of a folder
* ``pomona.streaming``  Structured Streaming versions of the listing jobs
"""

__version__ = "0.1.0"
