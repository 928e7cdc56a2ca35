from leadmill.cli import main

raise SystemExit(main())
