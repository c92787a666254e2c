"""DataFrame -> DataFrame steps of the weighting run.

* ``prepare``    current rows, cohorts, long answers, census margins, eligibility
* ``recode``     sex and gender recodes, birth dates, ages, demographics
* ``impute``     chained-equation imputation with tree-leaf donors
* ``geography``  one weighting area per sampled household
* ``weights``    design weights and non-response adjustments
* ``calibrate``  raking, percentiles, trimming and blending
* ``checks``     data checks and audits
"""
