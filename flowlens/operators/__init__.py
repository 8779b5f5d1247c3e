"""DataFrame operators: scans, traffic summaries, names, TCP quality, drops, video, RTP, flows, 802.11."""
