from starflow.cli import main

raise SystemExit(main())
