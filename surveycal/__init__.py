"""surveycal: household-survey weighting on Apache Spark.

Every step is a ``DataFrame -> DataFrame`` function so steps compose with
``DataFrame.transform``:

* ``sources``    read respondents, the sampling frame and the census cube; write dated CSVs
* ``functions``  column expressions: answer codes, birth dates, ages, text normalisation
* ``operators``  recoding, imputation, household area repair, design weights,
                 non-response adjustment, raking, trimming, blending and data checks
* ``plans``      whole weighting runs and named report queries over a table folder
* ``streaming``  incremental intake of respondent uploads
"""

__version__ = "0.1.0"
