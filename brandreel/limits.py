"""Input limits and supported formats of the media and speech models."""

MIB = 1024 * 1024

MAX_COMPLETION_BYTES = 100 * MIB
MAX_TRANSCRIPTION_BYTES = 700 * MIB
MAX_TRANSCRIPTION_SECONDS = 2 * 60 * 60

# Containers and audio codecs supported by the speech model.
TRANSCRIBABLE_CONTAINERS = ("mkv", "mp4", "ogv", "webm")
TRANSCRIBABLE_CODECS = ("flac", "mp3", "opus", "vorbis", "wav")

# Footage is transcoded to this audio codec because every model supports it.
TARGET_CODEC = "opus"

# Leave headroom below the size limit, because the bit rate varies and each chunk has its own header.
CHUNK_FILL_PERCENT = 95
