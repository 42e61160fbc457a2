from seqflow.functions.columns import (FIRE_ALERT_MESSAGE, FREEZING_ALARM_PREFIX,
                                      JITTER_MULTIPLIER, LATE_READING_PREFIX,
                                      array_text, epoch_ms_to_timestamp,
                                      fahrenheit_to_celsius, freezing_message,
                                      id_tokens, jitter_offset,
                                      late_reading_message, rising_message,
                                      window_end_ms)

__all__ = [
    "FIRE_ALERT_MESSAGE", "FREEZING_ALARM_PREFIX", "JITTER_MULTIPLIER", "LATE_READING_PREFIX",
    "array_text", "epoch_ms_to_timestamp", "fahrenheit_to_celsius", "freezing_message",
    "id_tokens", "jitter_offset", "late_reading_message", "rising_message", "window_end_ms",
]
