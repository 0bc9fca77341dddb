"""Reports, serving tables and analyses over a feed of event RSVPs, written for Apache Spark."""

__version__ = "0.1.0"
