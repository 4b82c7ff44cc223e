"""Product analytics for a job marketplace: a day-partitioned lake, a monthly report and analyses on Spark."""
