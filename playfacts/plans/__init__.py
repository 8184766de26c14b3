"""Writers and refresh plans: whole builds, partition overwrites, upserts, replays."""
