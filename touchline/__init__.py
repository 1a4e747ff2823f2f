"""Operations reporting for a youth-sports coach onboarding service, on Apache Spark."""

__version__ = "0.1.0"
