"""Training, scoring and validation of the propensity and churn models with Spark ML."""

from pyspark import cloudpickle

# Pickle these modules by value so that executors do not need the package installed.
for _module in ():
    cloudpickle.register_pickle_by_value(_module)
