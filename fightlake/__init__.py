"""fightlake: turn stored web pages of a fight-statistics site into clean,
typed event and fight tables with Spark DataFrame jobs."""

__version__ = "0.1.0"
